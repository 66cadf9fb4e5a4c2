-- Site and version rows no report can attach: unknown instance, or (identity, device) unknown component.
SELECT 'subscriber_site' AS table_name, 'no_instance' AS reason, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_instance AS i WHERE i.unified_instance_id = x.unified_instance_id)) AS orphan_rows, count(*) AS total_rows FROM subscriber_site AS x
UNION ALL SELECT 'product_version' AS table_name, 'no_instance' AS reason, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_instance AS i WHERE i.unified_instance_id = x.unified_instance_id)) AS orphan_rows, count(*) AS total_rows FROM product_version AS x
UNION ALL SELECT 'identity_version' AS table_name, 'no_instance' AS reason, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_instance AS i WHERE i.unified_instance_id = x.unified_instance_id)) AS orphan_rows, count(*) AS total_rows FROM identity_version AS x
UNION ALL SELECT 'device_version' AS table_name, 'no_instance' AS reason, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_instance AS i WHERE i.unified_instance_id = x.unified_instance_id)) AS orphan_rows, count(*) AS total_rows FROM device_version AS x
UNION ALL SELECT 'terminal_version' AS table_name, 'no_instance' AS reason, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_instance AS i WHERE i.unified_instance_id = x.unified_instance_id)) AS orphan_rows, count(*) AS total_rows FROM terminal_version AS x
UNION ALL SELECT 'identity_version', 'no_component', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_version AS p WHERE p.unified_instance_id = x.unified_instance_id AND p.component_id = x.component_id)), count(*) FROM identity_version AS x
UNION ALL SELECT 'device_version', 'no_component', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_version AS p WHERE p.unified_instance_id = x.unified_instance_id AND p.component_id = x.component_id)), count(*) FROM device_version AS x
