-- Each instance row with its resolved external id and where it came from.
SELECT unified_instance_id, sdp_instance_id, peoplesoft_instance_id,
       COALESCE(sdp_instance_id, peoplesoft_instance_id) AS resolved_id,
       CASE WHEN sdp_instance_id IS NOT NULL THEN 'primary' WHEN peoplesoft_instance_id IS NOT NULL THEN 'fallback' ELSE 'none' END AS source
FROM subscriber_instance
