-- Resolved ids held by two or more distinct instances.
SELECT COALESCE(sdp_instance_id, peoplesoft_instance_id) AS resolved_id, count(DISTINCT unified_instance_id) AS instance_count,
       count(*) AS row_count, min(unified_instance_id) AS min_instance_id, max(unified_instance_id) AS max_instance_id
FROM subscriber_instance WHERE COALESCE(sdp_instance_id, peoplesoft_instance_id) IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT unified_instance_id) >= 2
