-- Product and terminal version pairs of one instance whose periods overlap or touch.
SELECT p.unified_instance_id,
       p.component_id AS product_component_id,
       p.related_from_dttm AS product_from,
       p.related_to_dttm AS product_to,
       x.terminal_provisioning_key,
       x.gx_terminal_did,
       x.terminal_network,
       x.related_from_dttm AS terminal_from,
       x.related_to_dttm AS terminal_to,
       x.is_current_record AS terminal_is_current
FROM product_version AS p
JOIN terminal_version AS x ON p.unified_instance_id = x.unified_instance_id
 AND (p.related_to_dttm >= x.related_from_dttm OR p.related_to_dttm >= x.related_to_dttm)
 AND (p.related_from_dttm <= x.related_to_dttm OR p.related_from_dttm <= x.related_from_dttm)
