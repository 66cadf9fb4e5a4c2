-- Orders per month of order date and stored order type.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, order_type, count(*) AS order_rows,
       count(DISTINCT sigma_order_number) AS distinct_orders, count(DISTINCT product_instance_id) AS product_instances
FROM service_orders GROUP BY 1, 2
