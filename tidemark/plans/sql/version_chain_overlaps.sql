-- Per version chain, the number of row pairs whose periods overlap (touching excluded).
WITH h AS (SELECT row_number() OVER () AS rid, * FROM (SELECT 'product' AS history, unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM product_version
UNION ALL SELECT 'identity', unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM identity_version
UNION ALL SELECT 'device', unified_instance_id, component_id, related_from_dttm, related_to_dttm FROM device_version
UNION ALL SELECT 'terminal', unified_instance_id, CAST(NULL AS BIGINT), related_from_dttm, related_to_dttm FROM terminal_version) AS u),
n AS (SELECT history, unified_instance_id, component_id, count(*) AS version_count FROM h GROUP BY ALL),
b AS (SELECT rid, history, unified_instance_id, component_id,
             least(related_from_dttm, related_to_dttm) AS lo, greatest(related_from_dttm, related_to_dttm) AS hi
      FROM h WHERE related_from_dttm IS NOT NULL AND related_to_dttm IS NOT NULL),
p AS (SELECT x.history, x.unified_instance_id, x.component_id, count(*) AS overlapping_pairs
      FROM b AS x JOIN b AS y ON x.history = y.history AND x.unified_instance_id = y.unified_instance_id
       AND x.component_id IS NOT DISTINCT FROM y.component_id AND x.rid < y.rid
       AND greatest(x.lo, y.lo) < least(x.hi, y.hi)
      GROUP BY ALL)
SELECT n.history, n.unified_instance_id, n.component_id, n.version_count, p.overlapping_pairs
FROM n JOIN p ON n.history = p.history AND n.unified_instance_id = p.unified_instance_id
 AND n.component_id IS NOT DISTINCT FROM p.component_id
