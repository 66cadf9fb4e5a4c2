-- The 20 keys with most rows in each report (ties by ascending key, NULL first), with their share.
WITH o AS (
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
),
s AS (
WITH heads AS (
    SELECT i.unified_instance_id, i.instance_name, i.sdp_instance_id, i.peoplesoft_instance_id,
           i.activation_dttm, i.disconnect_dttm,
           s.site_folder_name, s.site_folder_id, s.site_id, s.site_name, s.site_type, s.aircraft_tail_number,
           a.customer_cle_id, a.customer_cle_name, a.customer_account_id,
           m.account_number AS sap_site_id
    FROM subscriber_instance AS i
    LEFT JOIN subscriber_site AS s ON i.unified_instance_id = s.unified_instance_id
    LEFT JOIN subscriber_account AS a ON i.provisioning_account_id = a.provisioning_account_id
    LEFT JOIN site_master AS m ON s.site_id = m.cmd_site_id
),
tails AS (
    SELECT p.unified_instance_id, p.subscription_plan_name, p.subscription_end_date,
           p.recommitment_start_date, p.recommitment_end_date,
           p.related_from_dttm AS product_related_from_dttm,
           iv.network_identity, d.nsd_type, t.terminal_provisioning_key, t.gx_terminal_did,
           t.related_from_dttm AS actual_activation_date_time, t.is_current_record AS is_latest,
           COALESCE(p.component_name = 'GX' OR iv.msisdn_usage = 'GX' OR t.terminal_network = 'GX', FALSE) AS gx_flag
    FROM product_version AS p
    LEFT JOIN identity_version AS iv
        ON p.unified_instance_id = iv.unified_instance_id AND p.component_id = iv.component_id
        AND (p.related_to_dttm >= iv.related_from_dttm OR p.related_to_dttm >= iv.related_to_dttm)
        AND (p.related_from_dttm <= iv.related_to_dttm OR p.related_from_dttm <= iv.related_from_dttm)
    LEFT JOIN device_version AS d
        ON p.unified_instance_id = d.unified_instance_id AND p.component_id = d.component_id
        AND (p.related_to_dttm >= d.related_from_dttm OR p.related_to_dttm >= d.related_to_dttm)
        AND (p.related_from_dttm <= d.related_to_dttm OR p.related_from_dttm <= d.related_from_dttm)
    LEFT JOIN terminal_version AS t
        ON p.unified_instance_id = t.unified_instance_id
        AND (p.related_to_dttm >= t.related_from_dttm OR p.related_to_dttm >= t.related_to_dttm)
        AND (p.related_from_dttm <= t.related_to_dttm OR p.related_from_dttm <= t.related_from_dttm)
),
heads_ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY unified_instance_id
            ORDER BY instance_name NULLS FIRST, sdp_instance_id NULLS FIRST, peoplesoft_instance_id NULLS FIRST,
                     activation_dttm NULLS FIRST, disconnect_dttm NULLS FIRST, site_folder_name NULLS FIRST,
                     site_folder_id NULLS FIRST, site_id NULLS FIRST, site_name NULLS FIRST, site_type NULLS FIRST,
                     aircraft_tail_number NULLS FIRST, customer_cle_id NULLS FIRST, customer_cle_name NULLS FIRST,
                     customer_account_id NULLS FIRST, sap_site_id NULLS FIRST
        ) AS head_rank,
        count(*) OVER (PARTITION BY unified_instance_id) AS head_count
    FROM heads
),
tails_ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY unified_instance_id
            ORDER BY actual_activation_date_time NULLS FIRST, subscription_plan_name NULLS FIRST,
                     subscription_end_date NULLS FIRST, recommitment_start_date NULLS FIRST,
                     recommitment_end_date NULLS FIRST, product_related_from_dttm NULLS FIRST,
                     network_identity NULLS FIRST, nsd_type NULLS FIRST, terminal_provisioning_key NULLS FIRST,
                     gx_terminal_did NULLS FIRST, is_latest NULLS FIRST, gx_flag NULLS FIRST
        ) AS tail_rank
    FROM tails
)
SELECT h.unified_instance_id, h.instance_name, h.sdp_instance_id, h.peoplesoft_instance_id,
       h.activation_dttm, h.disconnect_dttm, h.site_folder_name, h.site_folder_id, h.site_id, h.site_name,
       h.site_type, h.aircraft_tail_number, h.customer_cle_id, h.customer_cle_name, h.customer_account_id,
       h.sap_site_id, t.subscription_plan_name, t.subscription_end_date, t.recommitment_start_date,
       t.recommitment_end_date, t.product_related_from_dttm, t.network_identity, t.nsd_type,
       t.terminal_provisioning_key, t.gx_terminal_did, t.actual_activation_date_time, t.is_latest,
       COALESCE(t.gx_flag, FALSE) AS gx_flag,
       CAST((COALESCE(t.tail_rank, 1) - 1) * h.head_count + h.head_rank AS BIGINT) AS change_order
FROM heads_ranked AS h
LEFT JOIN tails_ranked AS t ON h.unified_instance_id = t.unified_instance_id
),
counts AS (
    SELECT 'orders' AS report, product_instance_id AS report_key, count(*) AS report_rows FROM o GROUP BY 2
    UNION ALL
    SELECT 'subscriptions', CAST(unified_instance_id AS VARCHAR), count(*) FROM s GROUP BY 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report ORDER BY report_rows DESC, report_key ASC NULLS FIRST) AS rank,
           report_rows / sum(report_rows) OVER (PARTITION BY report) AS share
    FROM counts
)
SELECT report, rank, report_key, report_rows, CAST(share AS DOUBLE) AS share FROM ranked WHERE rank <= 20
