-- Per instance: product versions, subscription report rows and unfiltered legacy alignment rows.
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
iheads AS (
    SELECT i.unified_instance_id
    FROM subscriber_instance AS i
    JOIN subscriber_site AS s ON i.unified_instance_id = s.unified_instance_id
    JOIN subscriber_account AS a ON i.provisioning_account_id = a.provisioning_account_id
    JOIN site_master AS m ON s.site_id = m.cmd_site_id
),
itails AS (
    SELECT p.unified_instance_id
    FROM product_version AS p
    JOIN identity_version AS iv ON p.unified_instance_id = iv.unified_instance_id
        AND (p.related_to_dttm > iv.related_from_dttm OR p.related_to_dttm > iv.related_to_dttm)
        AND (p.related_from_dttm < iv.related_to_dttm OR p.related_from_dttm < iv.related_from_dttm)
    JOIN device_version AS d ON p.unified_instance_id = d.unified_instance_id
        AND (p.related_to_dttm > d.related_from_dttm OR p.related_to_dttm > d.related_to_dttm)
        AND (p.related_from_dttm < d.related_to_dttm OR p.related_from_dttm < d.related_from_dttm)
    JOIN terminal_version AS t ON p.unified_instance_id = t.unified_instance_id
        AND (p.related_to_dttm > t.related_from_dttm OR p.related_to_dttm > t.related_to_dttm)
        AND (p.related_from_dttm < t.related_to_dttm OR p.related_from_dttm < t.related_from_dttm)
),
k AS (SELECT DISTINCT unified_instance_id FROM subscriber_instance),
c_p AS (SELECT unified_instance_id, count(*) AS n FROM product_version GROUP BY 1),
c_h AS (SELECT unified_instance_id, count(*) AS n FROM heads GROUP BY 1),
c_t AS (SELECT unified_instance_id, count(*) AS n FROM tails GROUP BY 1),
c_ih AS (SELECT unified_instance_id, count(*) AS n FROM iheads GROUP BY 1),
c_it AS (SELECT unified_instance_id, count(*) AS n FROM itails GROUP BY 1)
SELECT k.unified_instance_id,
       COALESCE(c_p.n, 0) AS product_versions,
       COALESCE(c_h.n, 0) * greatest(COALESCE(c_t.n, 0), 1) AS subscription_rows,
       COALESCE(c_ih.n, 0) * COALESCE(c_it.n, 0) AS legacy_rows
FROM k
LEFT JOIN c_p ON k.unified_instance_id = c_p.unified_instance_id
LEFT JOIN c_h ON k.unified_instance_id = c_h.unified_instance_id
LEFT JOIN c_t ON k.unified_instance_id = c_t.unified_instance_id
LEFT JOIN c_ih ON k.unified_instance_id = c_ih.unified_instance_id
LEFT JOIN c_it ON k.unified_instance_id = c_it.unified_instance_id
