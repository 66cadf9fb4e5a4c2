-- Per report and lookup, driving rows without any match.
SELECT 'orders' AS report, 'offering' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM offering_instance AS d WHERE d.product_instance_id = o.product_instance_id)) AS missing_rows, count(*) AS driving_rows FROM service_orders AS o
UNION ALL SELECT 'orders', 'customer', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM package_customer AS d WHERE d.product_instance_id = o.product_instance_id)), count(*) FROM service_orders AS o
UNION ALL SELECT 'orders', 'site', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM package_site AS d WHERE d.product_instance_id = o.product_instance_id)), count(*) FROM service_orders AS o
UNION ALL SELECT 'subscriptions', 'site', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_site AS d WHERE d.unified_instance_id = i.unified_instance_id)), count(*) FROM subscriber_instance AS i
UNION ALL SELECT 'subscriptions', 'account', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_account AS d WHERE d.provisioning_account_id = i.provisioning_account_id)), count(*) FROM subscriber_instance AS i
UNION ALL SELECT 'subscriptions', 'site_master', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM subscriber_site AS s JOIN site_master AS m ON s.site_id = m.cmd_site_id WHERE s.unified_instance_id = i.unified_instance_id)), count(*) FROM subscriber_instance AS i
UNION ALL SELECT 'subscriptions', 'product', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_version AS d WHERE d.unified_instance_id = i.unified_instance_id)), count(*) FROM subscriber_instance AS i
