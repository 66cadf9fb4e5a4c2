-- Per account and month, identities whose earliest version starts then and those whose latest one ends then.
WITH seen AS (
    SELECT i.provisioning_account_id, v.network_identity,
           min(least(related_from_dttm, related_to_dttm)) AS first_at, max(greatest(related_from_dttm, related_to_dttm)) AS last_at,
           bool_or(related_to_dttm IS NULL OR greatest(related_from_dttm, related_to_dttm) >= TIMESTAMP '9999-12-31') AS is_open
    FROM identity_version AS v JOIN subscriber_instance AS i USING (unified_instance_id)
    WHERE v.network_identity IS NOT NULL AND v.related_from_dttm IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT provisioning_account_id, date_trunc('month', first_at)::DATE AS month, 1 AS n, 0 AS l FROM seen
    UNION ALL SELECT provisioning_account_id, date_trunc('month', last_at)::DATE, 0, 1 FROM seen WHERE NOT is_open
)
SELECT provisioning_account_id, month, sum(n)::BIGINT AS new_identities, sum(l)::BIGINT AS lost_identities FROM months GROUP BY ALL
