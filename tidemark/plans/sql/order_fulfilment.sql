-- Each order with the earliest start of any version of its subscriber instances at or after its date.
WITH changes AS (
    SELECT unified_instance_id, related_from_dttm AS moment, 0 AS rank, 'product' AS history FROM product_version
    UNION SELECT unified_instance_id, related_from_dttm, 1, 'identity' FROM identity_version
    UNION SELECT unified_instance_id, related_from_dttm, 2, 'device' FROM device_version
    UNION SELECT unified_instance_id, related_from_dttm, 3, 'terminal' FROM terminal_version
),
own AS (
    SELECT DISTINCT i.sdp_instance_id, c.moment, c.rank, c.history
    FROM changes AS c JOIN subscriber_instance AS i USING (unified_instance_id)
),
orders AS (
    SELECT DISTINCT ON (sigma_order_number) sigma_order_number, product_instance_id, order_type, order_date FROM service_orders
),
following AS (
    SELECT o.*, c.moment, c.history,
           row_number() OVER (PARTITION BY o.sigma_order_number ORDER BY c.moment NULLS LAST, c.rank) AS n
    FROM orders AS o
    LEFT JOIN own AS c ON c.sdp_instance_id = o.product_instance_id AND c.moment >= o.order_date
)
SELECT sigma_order_number, product_instance_id, order_type, order_date, moment AS changed_at, history AS changed_history,
       CAST(floor((epoch_us(moment) - epoch_us(order_date)) / 86400000000) AS BIGINT) AS wait_days
FROM following WHERE n = 1
