-- Per instance, maximal stretches inside product coverage with no terminal version in force.
WITH b AS (
  SELECT 'p' AS kind, unified_instance_id AS k, least(related_from_dttm, related_to_dttm) AS lo,
         greatest(related_from_dttm, related_to_dttm) AS hi
  FROM product_version
  WHERE unified_instance_id IS NOT NULL AND related_from_dttm IS NOT NULL AND related_to_dttm IS NOT NULL
  UNION ALL
  SELECT 't', unified_instance_id, least(related_from_dttm, related_to_dttm), greatest(related_from_dttm, related_to_dttm)
  FROM terminal_version
  WHERE unified_instance_id IS NOT NULL AND related_from_dttm IS NOT NULL AND related_to_dttm IS NOT NULL),
ev AS (
  SELECT k, lo AS ts, CASE WHEN kind = 'p' THEN 1 ELSE 0 END AS dp, CASE WHEN kind = 't' THEN 1 ELSE 0 END AS dt FROM b WHERE lo < hi
  UNION ALL
  SELECT k, hi, CASE WHEN kind = 'p' THEN -1 ELSE 0 END, CASE WHEN kind = 't' THEN -1 ELSE 0 END FROM b WHERE lo < hi),
e AS (SELECT k, ts, sum(dp) AS dp, sum(dt) AS dt FROM ev GROUP BY k, ts),
r AS (
  SELECT k, ts,
         sum(dp) OVER (PARTITION BY k ORDER BY ts ROWS UNBOUNDED PRECEDING) AS p,
         sum(dt) OVER (PARTITION BY k ORDER BY ts ROWS UNBOUNDED PRECEDING) AS t,
         row_number() OVER (PARTITION BY k ORDER BY ts) AS pos,
         lead(ts) OVER (PARTITION BY k ORDER BY ts) AS nxt
  FROM e),
g AS (
  SELECT k, ts, nxt, pos - row_number() OVER (PARTITION BY k ORDER BY ts) AS run
  FROM r WHERE p > 0 AND t = 0)
SELECT k AS unified_instance_id, min(ts) AS gap_start, max(nxt) AS gap_end
FROM g GROUP BY k, run
