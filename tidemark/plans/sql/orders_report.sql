-- Order history: each order with every offering, customer and site row of its
-- product instance (NULL-filled when missing), numbered per instance by order
-- date (NULLs first); ties go by the order's own columns and then the lookup
-- columns, and repeated orders take consecutive numbers.
WITH orders AS (
    SELECT
        product_instance_id, sigma_order_number, order_type, order_subtype, order_date,
        row_number() OVER (
            PARTITION BY product_instance_id
            ORDER BY order_date NULLS FIRST, sigma_order_number NULLS FIRST,
                     order_type NULLS FIRST, order_subtype NULLS FIRST
        ) AS order_rank
    FROM service_orders
),
joined AS (
    SELECT o.*, p.product_offering_id, p.secondary_flag,
           c.customer_division, c.customer_folder, s.remote_site_id
    FROM orders AS o
    LEFT JOIN offering_instance AS p ON o.product_instance_id = p.product_instance_id
    LEFT JOIN package_customer AS c ON o.product_instance_id = c.product_instance_id
    LEFT JOIN package_site AS s ON o.product_instance_id = s.product_instance_id
)
SELECT
    product_instance_id, sigma_order_number, order_type,
    order_subtype AS modify_order_type, order_date,
    product_offering_id, secondary_flag, customer_division, customer_folder, remote_site_id,
    CAST(row_number() OVER (
        PARTITION BY product_instance_id
        ORDER BY order_rank, product_offering_id NULLS FIRST, secondary_flag NULLS FIRST,
                 customer_division NULLS FIRST, customer_folder NULLS FIRST, remote_site_id NULLS FIRST
    ) AS BIGINT) AS change_order
FROM joined
