-- Touch rows added or updated in July 2026 (local time).
SELECT *
FROM crm_touches
WHERE (date_added >= TIMESTAMP '2026-07-01 00:00:00' AND date_added < TIMESTAMP '2026-08-01 00:00:00')
   OR (updated_at >= TIMESTAMP '2026-07-01 00:00:00' AND updated_at < TIMESTAMP '2026-08-01 00:00:00')
