-- Product versions with strictly overlapping identity, device and terminal versions of the instance.
SELECT p.unified_instance_id, p.related_from_dttm AS product_from, p.related_to_dttm AS product_to,
       i.network_identity, d.nsd_type, t.terminal_provisioning_key,
       t.related_from_dttm AS terminal_from, t.related_to_dttm AS terminal_to,
       COALESCE(p.is_current_record AND i.is_current_record AND d.is_current_record AND t.is_current_record, FALSE) AS all_current,
       COALESCE(p.component_name = 'GX' OR i.msisdn_usage = 'GX' OR t.terminal_network = 'GX', FALSE) AS gx_flag
FROM product_version AS p
JOIN identity_version AS i ON p.unified_instance_id = i.unified_instance_id AND ((p.related_to_dttm > i.related_from_dttm OR p.related_to_dttm > i.related_to_dttm)
     AND (p.related_from_dttm < i.related_to_dttm OR p.related_from_dttm < i.related_from_dttm))
JOIN device_version AS d ON p.unified_instance_id = d.unified_instance_id AND ((p.related_to_dttm > d.related_from_dttm OR p.related_to_dttm > d.related_to_dttm)
     AND (p.related_from_dttm < d.related_to_dttm OR p.related_from_dttm < d.related_from_dttm))
JOIN terminal_version AS t ON p.unified_instance_id = t.unified_instance_id AND ((p.related_to_dttm > t.related_from_dttm OR p.related_to_dttm > t.related_to_dttm)
     AND (p.related_from_dttm < t.related_to_dttm OR p.related_from_dttm < t.related_from_dttm))
