-- Instance rows whose resolved id is the example id.
SELECT * FROM subscriber_instance WHERE COALESCE(sdp_instance_id, peoplesoft_instance_id) = 'ID_v3k8q1m0zt'
