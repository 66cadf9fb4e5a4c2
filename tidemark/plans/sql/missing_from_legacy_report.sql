-- Per instance, the first of the legacy report's requirements that no combination of its rows meets together with those before.
WITH product AS (SELECT *, row_number() OVER () AS p FROM product_version),
heads AS (
    SELECT i.unified_instance_id AS k, bool_or(s.unified_instance_id IS NOT NULL) AS site,
           bool_or(s.unified_instance_id IS NOT NULL AND a.provisioning_account_id IS NOT NULL) AS account,
           bool_or(m.cmd_site_id IS NOT NULL AND a.provisioning_account_id IS NOT NULL) AS master
    FROM subscriber_instance AS i
    LEFT JOIN subscriber_site AS s USING (unified_instance_id)
    LEFT JOIN subscriber_account AS a ON a.provisioning_account_id = i.provisioning_account_id
    LEFT JOIN site_master AS m ON m.cmd_site_id = s.site_id
    GROUP BY 1
),
identities AS (
    SELECT p.p, bool_or(coalesce(v.msisdn_usage = 'GX', FALSE)) AS gx FROM product AS p JOIN identity_version AS v USING (unified_instance_id)
    WHERE p.related_to_dttm > least(v.related_from_dttm, v.related_to_dttm) AND p.related_from_dttm < greatest(v.related_from_dttm, v.related_to_dttm) GROUP BY 1
),
devices AS (
    SELECT DISTINCT p.p FROM product AS p JOIN device_version AS v USING (unified_instance_id)
    WHERE p.related_to_dttm > least(v.related_from_dttm, v.related_to_dttm) AND p.related_from_dttm < greatest(v.related_from_dttm, v.related_to_dttm)
),
terminals AS (
    SELECT p.p, bool_or(coalesce(v.terminal_network = 'GX', FALSE)) AS gx FROM product AS p JOIN terminal_version AS v USING (unified_instance_id)
    WHERE p.related_to_dttm > least(v.related_from_dttm, v.related_to_dttm) AND p.related_from_dttm < greatest(v.related_from_dttm, v.related_to_dttm) GROUP BY 1
),
tails AS (
    SELECT p.unified_instance_id AS k, bool_or(i.p IS NOT NULL) AS identity, bool_or(i.p IS NOT NULL AND d.p IS NOT NULL) AS device,
           bool_or(i.p IS NOT NULL AND d.p IS NOT NULL AND t.p IS NOT NULL) AS terminal,
           bool_or(i.p IS NOT NULL AND d.p IS NOT NULL AND t.p IS NOT NULL AND (coalesce(p.component_name = 'GX', FALSE) OR i.gx OR t.gx)) AS gx
    FROM product AS p LEFT JOIN identities AS i USING (p) LEFT JOIN devices AS d USING (p) LEFT JOIN terminals AS t USING (p) GROUP BY 1
)
SELECT h.k AS unified_instance_id,
       CASE WHEN NOT site THEN 'site' WHEN t.k IS NULL THEN 'product' WHEN NOT account THEN 'account' WHEN NOT identity THEN 'identity'
            WHEN NOT device THEN 'device' WHEN NOT terminal THEN 'terminal' WHEN NOT master THEN 'site_master' WHEN NOT gx THEN 'gx' END AS missing_at
FROM heads AS h LEFT JOIN tails AS t USING (k)
