-- Per customer account and month: distinct instances activated and distinct instances disconnected.
WITH ev AS (
  SELECT provisioning_account_id, CAST(date_trunc('month', activation_dttm) AS DATE) AS month, unified_instance_id, 1 AS a, 0 AS d
  FROM subscriber_instance WHERE unified_instance_id IS NOT NULL AND activation_dttm IS NOT NULL
  UNION
  SELECT provisioning_account_id, CAST(date_trunc('month', disconnect_dttm) AS DATE), unified_instance_id, 0, 1
  FROM subscriber_instance WHERE unified_instance_id IS NOT NULL AND disconnect_dttm IS NOT NULL)
SELECT provisioning_account_id, month, CAST(sum(a) AS BIGINT) AS activated_instances, CAST(sum(d) AS BIGINT) AS disconnected_instances
FROM ev GROUP BY provisioning_account_id, month
