-- The longest term of any SIM card of each instance, the end of that term, and the days from disconnection to it, rounded up.
WITH terms AS (
    SELECT s.product_instance_id, max(p.minimum_subscription_period) AS term_months
    FROM package_sim AS s JOIN package_product AS p USING (product_instance_id, product_specification_id)
    WHERE p.minimum_subscription_period IS NOT NULL GROUP BY 1
),
found AS (
    SELECT DISTINCT unified_instance_id, sdp_instance_id, activation_dttm, disconnect_dttm, term_months,
           activation_dttm + to_months(term_months::INTEGER) AS committed_until
    FROM subscriber_instance JOIN terms ON sdp_instance_id = product_instance_id
)
SELECT *, CAST(greatest(ceil((epoch_us(committed_until) - epoch_us(disconnect_dttm)) / 86400000000),
                        CASE WHEN committed_until IS NOT NULL AND disconnect_dttm IS NOT NULL THEN 0 END) AS BIGINT) AS owed_days
FROM found
