-- Version chains whose current flags do not mark exactly one version, or hold NULL flags.
WITH h AS (SELECT 'product' AS history, unified_instance_id, component_id, related_from_dttm, related_to_dttm, is_current_record FROM product_version
UNION ALL SELECT 'identity', unified_instance_id, component_id, related_from_dttm, related_to_dttm, is_current_record FROM identity_version
UNION ALL SELECT 'device', unified_instance_id, component_id, related_from_dttm, related_to_dttm, is_current_record FROM device_version
UNION ALL SELECT 'terminal', unified_instance_id, CAST(NULL AS BIGINT), related_from_dttm, related_to_dttm, is_current_record FROM terminal_version)
SELECT history, unified_instance_id, component_id, count(*) AS version_count,
       count(*) FILTER (WHERE is_current_record) AS current_count,
       count(*) FILTER (WHERE is_current_record IS NULL) AS null_flag_count
FROM h GROUP BY ALL
HAVING count(*) FILTER (WHERE is_current_record) <> 1 OR count(*) FILTER (WHERE is_current_record IS NULL) > 0
