-- Labels that read as GX after trimming and case folding but fail the exact match.
SELECT 'component_name' AS column_name, component_name AS value, count(*) AS row_count,
       (SELECT count(*) FROM product_version WHERE component_name = 'GX') AS exact_gx_rows
FROM product_version WHERE component_name IS NOT NULL AND component_name <> 'GX' AND lower(regexp_replace(component_name, '^\s+|\s+$', '', 'g')) = 'gx' GROUP BY component_name
UNION ALL
SELECT 'msisdn_usage' AS column_name, msisdn_usage AS value, count(*) AS row_count,
       (SELECT count(*) FROM identity_version WHERE msisdn_usage = 'GX') AS exact_gx_rows
FROM identity_version WHERE msisdn_usage IS NOT NULL AND msisdn_usage <> 'GX' AND lower(regexp_replace(msisdn_usage, '^\s+|\s+$', '', 'g')) = 'gx' GROUP BY msisdn_usage
UNION ALL
SELECT 'terminal_network' AS column_name, terminal_network AS value, count(*) AS row_count,
       (SELECT count(*) FROM terminal_version WHERE terminal_network = 'GX') AS exact_gx_rows
FROM terminal_version WHERE terminal_network IS NOT NULL AND terminal_network <> 'GX' AND lower(regexp_replace(terminal_network, '^\s+|\s+$', '', 'g')) = 'gx' GROUP BY terminal_network
