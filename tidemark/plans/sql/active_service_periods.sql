-- Per instance, the maximal continuous periods covered by its product versions (overlap or touch merges).
WITH v AS (SELECT unified_instance_id, least(related_from_dttm, related_to_dttm) AS lo, greatest(related_from_dttm, related_to_dttm) AS hi
           FROM product_version WHERE related_from_dttm IS NOT NULL AND related_to_dttm IS NOT NULL),
r AS (SELECT *, max(hi) OVER (PARTITION BY unified_instance_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi FROM v),
g AS (SELECT *, sum(CASE WHEN prev_hi IS NULL OR lo > prev_hi THEN 1 ELSE 0 END)
                   OVER (PARTITION BY unified_instance_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece FROM r)
SELECT unified_instance_id, min(lo) AS period_start, max(hi) AS period_end, count(*) AS version_count
FROM g GROUP BY unified_instance_id, piece
