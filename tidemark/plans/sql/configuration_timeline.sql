-- Per instance, the moments at which any version starts or ends, the sets in force between them, and equal neighbours merged.
WITH versions AS (
    SELECT unified_instance_id AS k, 'product' AS kind, subscription_plan_name AS value, related_from_dttm AS a, coalesce(related_to_dttm, TIMESTAMP '9999-12-31 23:59:59') AS b FROM product_version
    UNION SELECT unified_instance_id, 'identity', network_identity, related_from_dttm, coalesce(related_to_dttm, TIMESTAMP '9999-12-31 23:59:59') FROM identity_version
    UNION SELECT unified_instance_id, 'device', nsd_type, related_from_dttm, coalesce(related_to_dttm, TIMESTAMP '9999-12-31 23:59:59') FROM device_version
    UNION SELECT unified_instance_id, 'terminal', terminal_provisioning_key, related_from_dttm, coalesce(related_to_dttm, TIMESTAMP '9999-12-31 23:59:59') FROM terminal_version
),
periods AS (SELECT k, kind, value, least(a, b) AS a, greatest(a, b) AS b FROM versions WHERE a IS NOT NULL AND a <> b),
moments AS (SELECT k, a AS t FROM periods UNION SELECT k, b FROM periods),
stretches AS (SELECT k, t AS s, lead(t) OVER (PARTITION BY k ORDER BY t) AS e FROM moments),
filled AS (
    SELECT x.k, x.s, x.e,
           list_sort(coalesce(list(DISTINCT p.value) FILTER (p.kind = 'product' AND p.value IS NOT NULL), [])) AS plans,
           list_sort(coalesce(list(DISTINCT p.value) FILTER (p.kind = 'identity' AND p.value IS NOT NULL), [])) AS identities,
           list_sort(coalesce(list(DISTINCT p.value) FILTER (p.kind = 'device' AND p.value IS NOT NULL), [])) AS devices,
           list_sort(coalesce(list(DISTINCT p.value) FILTER (p.kind = 'terminal' AND p.value IS NOT NULL), [])) AS terminals
    FROM stretches AS x JOIN periods AS p ON p.k = x.k AND p.a <= x.s AND p.b >= x.e
    GROUP BY x.k, x.s, x.e
    HAVING bool_or(p.kind = 'product')
),
marked AS (
    SELECT *, CASE WHEN lag(e) OVER w = s AND lag([plans, identities, devices, terminals]) OVER w = [plans, identities, devices, terminals] THEN 0 ELSE 1 END AS opens
    FROM filled WINDOW w AS (PARTITION BY k ORDER BY s)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY k ORDER BY s) AS n FROM marked)
SELECT k AS unified_instance_id, min(s) AS period_start, max(e) AS period_end,
       any_value(plans) AS plans, any_value(identities) AS identities, any_value(devices) AS devices, any_value(terminals) AS terminals
FROM numbered GROUP BY k, n
