-- Fallback ids hidden by a primary id, and whether a lookup by them finds another instance.
SELECT DISTINCT s.unified_instance_id, s.peoplesoft_instance_id,
       EXISTS (SELECT 1 FROM subscriber_instance AS o
               WHERE COALESCE(o.sdp_instance_id, o.peoplesoft_instance_id) = s.peoplesoft_instance_id
                 AND o.unified_instance_id <> s.unified_instance_id) AS reaches_other_instance
FROM subscriber_instance AS s
WHERE s.sdp_instance_id IS NOT NULL AND s.peoplesoft_instance_id IS NOT NULL
