-- Lookup keys occurring in two or more rows, with the number of distinct whole rows among them.
SELECT 'subscriber_site' AS table_name, CAST(unified_instance_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM subscriber_site AS t WHERE unified_instance_id IS NOT NULL GROUP BY unified_instance_id HAVING count(*) >= 2
UNION ALL SELECT 'subscriber_account' AS table_name, CAST(provisioning_account_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM subscriber_account AS t WHERE provisioning_account_id IS NOT NULL GROUP BY provisioning_account_id HAVING count(*) >= 2
UNION ALL SELECT 'site_master' AS table_name, CAST(cmd_site_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM site_master AS t WHERE cmd_site_id IS NOT NULL GROUP BY cmd_site_id HAVING count(*) >= 2
UNION ALL SELECT 'offering_instance' AS table_name, CAST(product_instance_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM offering_instance AS t WHERE product_instance_id IS NOT NULL GROUP BY product_instance_id HAVING count(*) >= 2
UNION ALL SELECT 'package_customer' AS table_name, CAST(product_instance_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM package_customer AS t WHERE product_instance_id IS NOT NULL GROUP BY product_instance_id HAVING count(*) >= 2
