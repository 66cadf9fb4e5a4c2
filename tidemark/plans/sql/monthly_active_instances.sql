-- Per month 2015-01..2026-12, instances with a product version in force (inclusive rule), and with an exact-GX one.
WITH m AS (SELECT CAST(d AS DATE) AS month, d AS m_from, d + INTERVAL 1 MONTH AS m_to
           FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g(d)),
a AS (SELECT m.month, p.unified_instance_id, p.component_name
      FROM m JOIN product_version AS p
        ON (m.m_to >= p.related_from_dttm OR m.m_to >= p.related_to_dttm)
       AND (m.m_from <= p.related_to_dttm OR m.m_from <= p.related_from_dttm))
SELECT m.month, count(DISTINCT a.unified_instance_id) AS active_instances,
       count(DISTINCT a.unified_instance_id) FILTER (WHERE a.component_name = 'GX') AS gx_instances
FROM m LEFT JOIN a ON m.month = a.month GROUP BY m.month
