-- Id values that are empty or carry leading or trailing white space.
SELECT unified_instance_id, 'sdp_instance_id' AS id_column, sdp_instance_id AS raw_value,
       CASE WHEN sdp_instance_id = '' THEN 'empty' ELSE 'padded' END AS issue
FROM subscriber_instance
WHERE sdp_instance_id = '' OR regexp_replace(sdp_instance_id, '^\s+|\s+$', '', 'g') <> sdp_instance_id
UNION ALL
SELECT unified_instance_id, 'peoplesoft_instance_id', peoplesoft_instance_id,
       CASE WHEN peoplesoft_instance_id = '' THEN 'empty' ELSE 'padded' END
FROM subscriber_instance
WHERE peoplesoft_instance_id = '' OR regexp_replace(peoplesoft_instance_id, '^\s+|\s+$', '', 'g') <> peoplesoft_instance_id
