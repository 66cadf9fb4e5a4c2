-- Version rows with NULL bounds, reversed or zero-length periods; one row per anomaly.
WITH h AS (SELECT 'product' AS history, unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM product_version
UNION ALL SELECT 'identity', unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM identity_version
UNION ALL SELECT 'device', unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM device_version
UNION ALL SELECT 'terminal', unified_instance_id, CAST(NULL AS BIGINT), related_from_dttm, related_to_dttm FROM terminal_version)
SELECT history, unified_instance_id, component_id, related_from_dttm, related_to_dttm, 'null_start' AS anomaly FROM h WHERE related_from_dttm IS NULL
UNION ALL SELECT history, unified_instance_id, component_id, related_from_dttm, related_to_dttm, 'null_end' FROM h WHERE related_to_dttm IS NULL
UNION ALL SELECT history, unified_instance_id, component_id, related_from_dttm, related_to_dttm, 'reversed' FROM h WHERE related_from_dttm > related_to_dttm
UNION ALL SELECT history, unified_instance_id, component_id, related_from_dttm, related_to_dttm, 'zero_length' FROM h WHERE related_from_dttm = related_to_dttm
