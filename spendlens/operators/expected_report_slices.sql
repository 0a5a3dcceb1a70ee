-- Every account and day of July 2026, the cabinet falling back to the login.
SELECT
    login,
    coalesce(nullif(cabinet_id, ''), login) AS cabinet_id,
    CAST(d AS DATE) AS day
FROM ad_accounts,
     generate_series(DATE '2026-07-01', DATE '2026-07-31', INTERVAL 1 DAY) AS g(d)
