-- Per tail number, the instances it carried in order of activation (NULLs first, then instance id).
WITH pairs AS (SELECT DISTINCT aircraft_tail_number, unified_instance_id FROM subscriber_site WHERE aircraft_tail_number IS NOT NULL),
inst AS (SELECT unified_instance_id, min(activation_dttm) AS activation_dttm, max(disconnect_dttm) AS disconnect_dttm
         FROM subscriber_instance GROUP BY 1),
j AS (SELECT p.aircraft_tail_number, p.unified_instance_id, i.activation_dttm, i.disconnect_dttm
      FROM pairs AS p LEFT JOIN inst AS i ON p.unified_instance_id = i.unified_instance_id)
SELECT *, row_number() OVER (PARTITION BY aircraft_tail_number ORDER BY activation_dttm NULLS FIRST, unified_instance_id) AS instance_order,
       count(*) OVER (PARTITION BY aircraft_tail_number) AS instance_count
FROM j
