-- Per plan and month, instances with a product version of that plan in force (inclusive rule), up to the latest closed bound.
WITH p AS (SELECT * FROM product_version WHERE subscription_plan_name IS NOT NULL AND unified_instance_id IS NOT NULL),
b AS (SELECT least(related_from_dttm, related_to_dttm) AS lo,
             greatest(CASE WHEN related_from_dttm < TIMESTAMP '9999-01-01' THEN related_from_dttm END,
                      CASE WHEN related_to_dttm < TIMESTAMP '9999-01-01' THEN related_to_dttm END) AS hi FROM p),
m AS (SELECT CAST(d AS DATE) AS month, d AS m_from, d + INTERVAL 1 MONTH AS m_to
      FROM (SELECT unnest(generate_series(date_trunc('month', min(lo)) - INTERVAL 1 MONTH, date_trunc('month', max(hi)), INTERVAL 1 MONTH)) AS d FROM b))
SELECT p.subscription_plan_name, m.month, count(DISTINCT p.unified_instance_id) AS active_instances
FROM m JOIN p
  ON (m.m_to >= p.related_from_dttm OR m.m_to >= p.related_to_dttm)
 AND (m.m_from <= p.related_to_dttm OR m.m_from <= p.related_from_dttm)
GROUP BY p.subscription_plan_name, m.month
