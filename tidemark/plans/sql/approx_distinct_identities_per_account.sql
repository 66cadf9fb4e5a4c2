-- Distinct network identities and instances per account over the whole history.
SELECT i.provisioning_account_id,
       CAST(count(DISTINCT v.network_identity) AS DOUBLE) AS est_identities,
       CAST(count(DISTINCT v.unified_instance_id) AS DOUBLE) AS est_instances
FROM identity_version AS v
JOIN (SELECT DISTINCT unified_instance_id, provisioning_account_id FROM subscriber_instance) AS i
  ON v.unified_instance_id = i.unified_instance_id
WHERE v.network_identity IS NOT NULL
GROUP BY i.provisioning_account_id
