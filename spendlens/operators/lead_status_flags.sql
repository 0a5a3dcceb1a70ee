-- Displayed and normalised status, target flag, lead day and deal amount per stored lead.
WITH s AS (
    SELECT
        estate_buy_id,
        created_at,
        deal_id,
        deal_sum,
        coalesce(nullif(custom_status_name, ''), nullif(status_name, ''), '') AS status_human
    FROM lead_store
    WHERE created_at IS NOT NULL
)
SELECT
    estate_buy_id AS buy_id,
    CAST(created_at AS DATE) AS lead_date,
    status_human,
    lower(trim(status_human, ' ')) AS status_norm,
    CASE WHEN lower(trim(status_human, ' ')) IN
         ('подбор', 'бронь', 'сделка в работе', 'сделка проведена', 'сделка совершена') THEN 1 ELSE 0 END AS is_target,
    deal_id,
    CAST(coalesce(deal_sum, 0) AS DECIMAL(24, 6)) AS deal_sum
FROM s
