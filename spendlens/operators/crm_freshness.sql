-- How current the stored CRM leads are, as of 2026-07-31.
SELECT
    max(CAST(created_at AS DATE)) AS last_created_day,
    max(CAST(date_modified AS DATE)) AS last_modified_day,
    CAST(count(*) FILTER (WHERE CAST(created_at AS DATE) >= DATE '2026-07-24'
                             OR CAST(date_modified AS DATE) >= DATE '2026-07-24') AS BIGINT) AS recent_leads
FROM lead_store
