-- Current product versions whose subscription or recommitment end falls in 2025.
SELECT p.unified_instance_id, i.sdp_instance_id, p.component_id, p.subscription_plan_name, p.subscription_end_date,
       p.recommitment_end_date,
       CASE WHEN p.subscription_end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
             AND p.recommitment_end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN 'both'
            WHEN p.subscription_end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN 'subscription'
            ELSE 'recommitment' END AS ending
FROM product_version AS p LEFT JOIN subscriber_instance AS i ON p.unified_instance_id = i.unified_instance_id
WHERE p.is_current_record AND (p.subscription_end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
                               OR p.recommitment_end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
