-- Terminal keys used by two or more instances, numbered by first use (NULLs first, then instance id).
WITH per AS (SELECT terminal_provisioning_key, unified_instance_id, min(related_from_dttm) AS first_from
             FROM terminal_version WHERE terminal_provisioning_key IS NOT NULL GROUP BY 1, 2)
SELECT terminal_provisioning_key, unified_instance_id, first_from,
       row_number() OVER (PARTITION BY terminal_provisioning_key ORDER BY first_from NULLS FIRST, unified_instance_id) AS move_order,
       count(*) OVER (PARTITION BY terminal_provisioning_key) AS instance_count
FROM per QUALIFY count(*) OVER (PARTITION BY terminal_provisioning_key) >= 2
