-- Per source table: total rows, distinct whole rows and extra copies.
SELECT 'service_orders' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM service_orders) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_orders) AS d) AS extra_copies FROM service_orders
UNION ALL SELECT 'offering_instance' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM offering_instance) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM offering_instance) AS d) AS extra_copies FROM offering_instance
UNION ALL SELECT 'package_customer' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM package_customer) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM package_customer) AS d) AS extra_copies FROM package_customer
UNION ALL SELECT 'package_site' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM package_site) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM package_site) AS d) AS extra_copies FROM package_site
UNION ALL SELECT 'subscriber_instance' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_instance) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_instance) AS d) AS extra_copies FROM subscriber_instance
UNION ALL SELECT 'subscriber_site' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_site) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_site) AS d) AS extra_copies FROM subscriber_site
UNION ALL SELECT 'subscriber_account' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_account) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_account) AS d) AS extra_copies FROM subscriber_account
UNION ALL SELECT 'site_master' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM site_master) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM site_master) AS d) AS extra_copies FROM site_master
UNION ALL SELECT 'product_version' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_version) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_version) AS d) AS extra_copies FROM product_version
UNION ALL SELECT 'identity_version' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM identity_version) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM identity_version) AS d) AS extra_copies FROM identity_version
UNION ALL SELECT 'device_version' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM device_version) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_version) AS d) AS extra_copies FROM device_version
UNION ALL SELECT 'terminal_version' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM terminal_version) AS d) AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM terminal_version) AS d) AS extra_copies FROM terminal_version
