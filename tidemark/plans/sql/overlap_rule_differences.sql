-- Pairs matched by the inclusive overlap rule but not the strict one, per history table.
SELECT 'identity' AS history, p.unified_instance_id, p.related_from_dttm AS product_from, p.related_to_dttm AS product_to,
       x.related_from_dttm AS other_from, x.related_to_dttm AS other_to
FROM product_version AS p JOIN identity_version AS x ON p.unified_instance_id = x.unified_instance_id
 AND ((p.related_to_dttm >= x.related_from_dttm OR p.related_to_dttm >= x.related_to_dttm)
     AND (p.related_from_dttm <= x.related_to_dttm OR p.related_from_dttm <= x.related_from_dttm))
 AND NOT COALESCE(((p.related_to_dttm > x.related_from_dttm OR p.related_to_dttm > x.related_to_dttm)
     AND (p.related_from_dttm < x.related_to_dttm OR p.related_from_dttm < x.related_from_dttm)), FALSE)
UNION ALL
SELECT 'device' AS history, p.unified_instance_id, p.related_from_dttm AS product_from, p.related_to_dttm AS product_to,
       x.related_from_dttm AS other_from, x.related_to_dttm AS other_to
FROM product_version AS p JOIN device_version AS x ON p.unified_instance_id = x.unified_instance_id
 AND ((p.related_to_dttm >= x.related_from_dttm OR p.related_to_dttm >= x.related_to_dttm)
     AND (p.related_from_dttm <= x.related_to_dttm OR p.related_from_dttm <= x.related_from_dttm))
 AND NOT COALESCE(((p.related_to_dttm > x.related_from_dttm OR p.related_to_dttm > x.related_to_dttm)
     AND (p.related_from_dttm < x.related_to_dttm OR p.related_from_dttm < x.related_from_dttm)), FALSE)
UNION ALL
SELECT 'terminal' AS history, p.unified_instance_id, p.related_from_dttm AS product_from, p.related_to_dttm AS product_to,
       x.related_from_dttm AS other_from, x.related_to_dttm AS other_to
FROM product_version AS p JOIN terminal_version AS x ON p.unified_instance_id = x.unified_instance_id
 AND ((p.related_to_dttm >= x.related_from_dttm OR p.related_to_dttm >= x.related_to_dttm)
     AND (p.related_from_dttm <= x.related_to_dttm OR p.related_from_dttm <= x.related_from_dttm))
 AND NOT COALESCE(((p.related_to_dttm > x.related_from_dttm OR p.related_to_dttm > x.related_to_dttm)
     AND (p.related_from_dttm < x.related_to_dttm OR p.related_from_dttm < x.related_from_dttm)), FALSE)
