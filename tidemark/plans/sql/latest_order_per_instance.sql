-- Per product instance, its latest orders (NULL dates earliest) with offering and customer.
WITH o AS (SELECT *, max(order_date) OVER (PARTITION BY product_instance_id) AS latest,
                  count(*) OVER (PARTITION BY product_instance_id) AS order_count
           FROM service_orders WHERE product_instance_id IS NOT NULL)
SELECT o.product_instance_id, o.sigma_order_number, o.order_type, o.order_date, f.product_offering_id, c.customer_division, o.order_count
FROM o
LEFT JOIN offering_instance AS f ON o.product_instance_id = f.product_instance_id
LEFT JOIN package_customer AS c ON o.product_instance_id = c.product_instance_id
WHERE o.order_date IS NOT DISTINCT FROM o.latest
