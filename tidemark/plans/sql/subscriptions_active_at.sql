-- Every instance with the product, identity, device and terminal versions in force at 2021-01-01.
WITH p AS (SELECT * FROM product_version AS v WHERE ((TIMESTAMP '2021-01-01 00:00:00' >= v.related_from_dttm OR TIMESTAMP '2021-01-01 00:00:00' >= v.related_to_dttm) AND (TIMESTAMP '2021-01-01 00:00:00' <= v.related_to_dttm OR TIMESTAMP '2021-01-01 00:00:00' <= v.related_from_dttm))),
     i AS (SELECT * FROM identity_version AS v WHERE ((TIMESTAMP '2021-01-01 00:00:00' >= v.related_from_dttm OR TIMESTAMP '2021-01-01 00:00:00' >= v.related_to_dttm) AND (TIMESTAMP '2021-01-01 00:00:00' <= v.related_to_dttm OR TIMESTAMP '2021-01-01 00:00:00' <= v.related_from_dttm))),
     d AS (SELECT * FROM device_version AS v WHERE ((TIMESTAMP '2021-01-01 00:00:00' >= v.related_from_dttm OR TIMESTAMP '2021-01-01 00:00:00' >= v.related_to_dttm) AND (TIMESTAMP '2021-01-01 00:00:00' <= v.related_to_dttm OR TIMESTAMP '2021-01-01 00:00:00' <= v.related_from_dttm))),
     t AS (SELECT * FROM terminal_version AS v WHERE ((TIMESTAMP '2021-01-01 00:00:00' >= v.related_from_dttm OR TIMESTAMP '2021-01-01 00:00:00' >= v.related_to_dttm) AND (TIMESTAMP '2021-01-01 00:00:00' <= v.related_to_dttm OR TIMESTAMP '2021-01-01 00:00:00' <= v.related_from_dttm)))
SELECT s.unified_instance_id, p.component_id, p.subscription_plan_name, i.network_identity, d.nsd_type,
       t.terminal_provisioning_key, t.terminal_network
FROM subscriber_instance AS s
LEFT JOIN p ON s.unified_instance_id = p.unified_instance_id
LEFT JOIN i ON p.unified_instance_id = i.unified_instance_id AND p.component_id = i.component_id
LEFT JOIN d ON p.unified_instance_id = d.unified_instance_id AND p.component_id = d.component_id
LEFT JOIN t ON p.unified_instance_id = t.unified_instance_id
