-- Legacy GX history of one resolved identifier (primary id, else fallback id):
-- the bulk legacy rows restricted to that id.
SELECT * FROM (
SELECT
    i.instance_name AS product_offering_name,
    a.customer_cle_id AS cle_id,
    a.customer_cle_name AS cle_name,
    a.customer_account_id AS billing_account_id,
    s.site_folder_name,
    s.site_folder_id AS site_folder,
    s.site_id,
    s.site_name,
    m.account_number AS sap_site_id,
    s.site_type,
    iv.network_identity AS imsi,
    s.aircraft_tail_number AS tail_number,
    p.subscription_plan_name,
    d.nsd_type,
    t.terminal_provisioning_key,
    i.activation_dttm AS activation_start_date,
    p.subscription_end_date AS subscription_period_end_date,
    p.recommitment_start_date,
    p.recommitment_end_date,
    t.gx_terminal_did,
    p.related_from_dttm AS created_date_time,
    t.related_from_dttm AS actual_activation_date_time,
    t.is_current_record AS is_latest,
    i.activation_dttm AS effective_start_date,
    i.disconnect_dttm AS effective_end_date,
    COALESCE(i.sdp_instance_id, i.peoplesoft_instance_id) AS product_offering_instance_id,
    COALESCE(p.is_current_record AND iv.is_current_record AND d.is_current_record AND t.is_current_record, FALSE)
        AS is_current_record__c,
    COALESCE(p.component_name = 'GX' OR iv.msisdn_usage = 'GX' OR t.terminal_network = 'GX', FALSE) AS gx_flag
FROM subscriber_instance AS i
JOIN subscriber_site AS s ON i.unified_instance_id = s.unified_instance_id
JOIN product_version AS p ON s.unified_instance_id = p.unified_instance_id
JOIN subscriber_account AS a ON i.provisioning_account_id = a.provisioning_account_id
JOIN identity_version AS iv
    ON i.unified_instance_id = iv.unified_instance_id
    AND (p.related_to_dttm > iv.related_from_dttm OR p.related_to_dttm > iv.related_to_dttm)
    AND (p.related_from_dttm < iv.related_to_dttm OR p.related_from_dttm < iv.related_from_dttm)
JOIN device_version AS d
    ON i.unified_instance_id = d.unified_instance_id
    AND (p.related_to_dttm > d.related_from_dttm OR p.related_to_dttm > d.related_to_dttm)
    AND (p.related_from_dttm < d.related_to_dttm OR p.related_from_dttm < d.related_from_dttm)
JOIN terminal_version AS t
    ON i.unified_instance_id = t.unified_instance_id
    AND (p.related_to_dttm > t.related_from_dttm OR p.related_to_dttm > t.related_to_dttm)
    AND (p.related_from_dttm < t.related_to_dttm OR p.related_from_dttm < t.related_from_dttm)
JOIN site_master AS m ON s.site_id = m.cmd_site_id
WHERE COALESCE(p.component_name = 'GX' OR iv.msisdn_usage = 'GX' OR t.terminal_network = 'GX', FALSE)
) AS legacy
WHERE product_offering_instance_id = 'ID_v3k8q1m0zt'
