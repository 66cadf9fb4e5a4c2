-- Product versions whose plan differs from the previous version of the same instance and component.
WITH v AS (
  SELECT unified_instance_id, component_id, subscription_plan_name, related_from_dttm,
         row_number() OVER (PARTITION BY unified_instance_id, component_id
                            ORDER BY related_from_dttm ASC NULLS FIRST, subscription_plan_name ASC NULLS FIRST,
                                     related_to_dttm ASC NULLS FIRST) AS n
  FROM product_version
  WHERE unified_instance_id IS NOT NULL)
SELECT cur.unified_instance_id, cur.component_id, CAST(cur.n AS BIGINT) AS version_number,
       prev.subscription_plan_name AS previous_plan, cur.subscription_plan_name AS new_plan,
       cur.related_from_dttm AS changed_at
FROM v AS cur
JOIN v AS prev
  ON cur.unified_instance_id = prev.unified_instance_id
 AND cur.component_id IS NOT DISTINCT FROM prev.component_id
 AND cur.n = prev.n + 1
WHERE cur.subscription_plan_name IS DISTINCT FROM prev.subscription_plan_name
