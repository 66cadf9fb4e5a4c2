-- Product and identity version pairs of one instance and component whose periods overlap or touch.
SELECT p.unified_instance_id,
       p.component_id,
       p.related_from_dttm AS product_from,
       p.related_to_dttm AS product_to,
       x.network_identity,
       x.msisdn_usage,
       x.related_from_dttm AS identity_from,
       x.related_to_dttm AS identity_to,
       x.is_current_record AS identity_is_current
FROM product_version AS p
JOIN identity_version AS x ON p.unified_instance_id = x.unified_instance_id AND p.component_id = x.component_id
 AND (p.related_to_dttm >= x.related_from_dttm OR p.related_to_dttm >= x.related_to_dttm)
 AND (p.related_from_dttm <= x.related_to_dttm OR p.related_from_dttm <= x.related_from_dttm)
