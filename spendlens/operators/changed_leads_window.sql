-- Lead rows created or modified in July 2026 (local time, UTC+5), with contact phones and emails.
SELECT
    l.estate_buy_id, l.created_at,
    CAST(make_timestamp(l.date_modified * 1000000) + INTERVAL 5 HOUR AS TIMESTAMP) AS date_modified,
    l.status_name, l.custom_status_name, l.deal_id, l.deal_sum, l.channel_type, l.channel_name,
    l.channel_medium, l.utm_source, l.utm_medium, l.utm_campaign, l.utm_content, l.contacts_id,
    c.contacts_buy_phones, c.contacts_buy_emails, l.contacts_buy_dob, l.contacts_buy_marital_status,
    l.contacts_buy_geo_country_name, l.contacts_buy_geo_city_name, l.contacts_buy_geo_region_name,
    l.manager_id, l.call_center_manager_id, l.agent_name, l.agency_name, l.category, l.deal_price,
    l.deal_date, l.deal_program_name, l.estate_sell_id, l.extracted_at
FROM crm_leads l
LEFT JOIN crm_contacts c ON c.contacts_id = l.contacts_id
WHERE (l.created_at >= TIMESTAMP '2026-07-01 00:00:00' AND l.created_at < TIMESTAMP '2026-08-01 00:00:00')
   OR (make_timestamp(l.date_modified * 1000000) + INTERVAL 5 HOUR >= TIMESTAMP '2026-07-01 00:00:00'
       AND make_timestamp(l.date_modified * 1000000) + INTERVAL 5 HOUR < TIMESTAMP '2026-08-01 00:00:00')
