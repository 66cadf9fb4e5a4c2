-- Ids of orders and of subscriber instances matched exactly, with the side they occur on.
WITH o AS (SELECT product_instance_id AS id, count(*) AS order_rows FROM service_orders WHERE product_instance_id IS NOT NULL GROUP BY 1),
i AS (SELECT sdp_instance_id AS id, count(DISTINCT unified_instance_id) AS instance_count FROM subscriber_instance
      WHERE sdp_instance_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.id, i.id) AS id, COALESCE(o.order_rows, 0) AS order_rows, COALESCE(i.instance_count, 0) AS instance_count,
       CASE WHEN o.id IS NOT NULL AND i.id IS NOT NULL THEN 'both' WHEN o.id IS NOT NULL THEN 'orders_only' ELSE 'subscriptions_only' END AS status
FROM o FULL JOIN i ON o.id = i.id
