-- Each order with the instances whose primary id equals its product instance id.
SELECT o.product_instance_id, o.sigma_order_number, o.order_type, o.order_date, i.unified_instance_id, i.activation_dttm,
       i.disconnect_dttm,
       CASE WHEN o.order_date IS NOT NULL AND i.activation_dttm IS NOT NULL THEN o.order_date < i.activation_dttm END AS before_activation
FROM service_orders AS o LEFT JOIN subscriber_instance AS i ON o.product_instance_id = i.sdp_instance_id
