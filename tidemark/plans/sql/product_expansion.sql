-- Each instance with every product version (NULL-filled when none).
SELECT i.unified_instance_id, p.component_id, p.component_name, p.subscription_plan_name, p.subscription_end_date,
       p.recommitment_start_date, p.recommitment_end_date,
       p.related_from_dttm AS product_related_from_dttm, p.related_to_dttm AS product_related_to_dttm
FROM subscriber_instance AS i
LEFT JOIN product_version AS p ON i.unified_instance_id = p.unified_instance_id
