-- Version rows starting after their instance was disconnected, with whole days after.
WITH h AS (SELECT 'product' AS history, unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM product_version
UNION ALL SELECT 'identity', unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM identity_version
UNION ALL SELECT 'device', unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM device_version
UNION ALL SELECT 'terminal', unified_instance_id, CAST(NULL AS BIGINT), related_from_dttm, related_to_dttm FROM terminal_version)
SELECT h.history, h.unified_instance_id, h.component_id, h.related_from_dttm, i.disconnect_dttm,
       CAST(floor((epoch_us(h.related_from_dttm) - epoch_us(i.disconnect_dttm)) / 86400000000.0) AS BIGINT) AS days_after
FROM h JOIN subscriber_instance AS i ON h.unified_instance_id = i.unified_instance_id
WHERE i.disconnect_dttm IS NOT NULL AND i.disconnect_dttm < h.related_from_dttm
