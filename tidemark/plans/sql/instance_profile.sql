-- Each instance with site, account and site-master account number, NULL-filled when missing.
SELECT i.unified_instance_id, i.provisioning_account_id, i.instance_name, i.sdp_instance_id, i.peoplesoft_instance_id,
       i.activation_dttm, i.disconnect_dttm, s.site_folder_name, s.site_folder_id, s.site_id, s.site_name, s.site_type,
       s.aircraft_tail_number, a.customer_cle_id, a.customer_cle_name, a.customer_account_id, m.account_number AS sap_site_id
FROM subscriber_instance AS i
LEFT JOIN subscriber_site AS s ON i.unified_instance_id = s.unified_instance_id
LEFT JOIN subscriber_account AS a ON i.provisioning_account_id = a.provisioning_account_id
LEFT JOIN site_master AS m ON s.site_id = m.cmd_site_id
