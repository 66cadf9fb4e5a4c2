-- Network identities held by two or more instances, with each holder's span.
WITH per AS (SELECT network_identity, unified_instance_id, min(related_from_dttm) AS first_from,
                    max(related_to_dttm) AS last_to, count(*) AS version_rows
             FROM identity_version WHERE network_identity IS NOT NULL GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY network_identity) AS instance_count FROM per
QUALIFY count(*) OVER (PARTITION BY network_identity) >= 2
