-- Per identity or terminal, the moments at which any use starts or ends, the instances between them, and equal neighbours merged.
WITH versions AS (
    SELECT 'identity' AS resource, network_identity AS value, unified_instance_id AS k, related_from_dttm AS a, coalesce(related_to_dttm, TIMESTAMP '9999-12-31 23:59:59') AS b FROM identity_version
    UNION SELECT 'terminal', terminal_provisioning_key, unified_instance_id, related_from_dttm, coalesce(related_to_dttm, TIMESTAMP '9999-12-31 23:59:59') FROM terminal_version
),
periods AS (SELECT resource, value, k, least(a, b) AS a, greatest(a, b) AS b FROM versions WHERE value IS NOT NULL AND a IS NOT NULL AND a <> b),
moments AS (SELECT resource, value, a AS t FROM periods UNION SELECT resource, value, b FROM periods),
stretches AS (SELECT resource, value, t AS s, lead(t) OVER (PARTITION BY resource, value ORDER BY t) AS e FROM moments),
filled AS (
    SELECT x.resource, x.value, x.s, x.e, list_sort(list(DISTINCT p.k)) AS instances
    FROM stretches AS x JOIN periods AS p ON p.resource = x.resource AND p.value = x.value AND p.a <= x.s AND p.b >= x.e
    GROUP BY x.resource, x.value, x.s, x.e
),
marked AS (
    SELECT *, CASE WHEN lag(e) OVER w = s AND lag(instances) OVER w = instances THEN 0 ELSE 1 END AS opens
    FROM filled WINDOW w AS (PARTITION BY resource, value ORDER BY s)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY resource, value ORDER BY s) AS n FROM marked)
SELECT resource, value, min(s) AS period_start, max(e) AS period_end, any_value(instances) AS instances
FROM numbered GROUP BY resource, value, n HAVING len(any_value(instances)) > 1
