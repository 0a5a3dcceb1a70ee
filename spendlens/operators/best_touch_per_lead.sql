-- The attributing touch of each lead: ad-like tier first, then the newest by date_added, updated_at, id.
WITH ranked AS (
    SELECT
        estate_buy_id,
        id,
        date_added,
        updated_at,
        CASE
            WHEN lower(trim(coalesce(utm_source, ''), ' ')) IN
                 ('yandex', 'ya.direct', 'yandex_context', 'yandex_apartments', 'ya_apartments', 'realtyyandex')
              OR coalesce(strpos(lower(utm_campaign), 'cid:') > 0, false)
              OR coalesce(strpos(lower(utm_campaign), 'gid:') > 0, false)
              OR coalesce(strpos(lower(utm_content), 'cid:') > 0, false)
              OR coalesce(strpos(lower(utm_content), 'gid:') > 0, false)
            THEN 1 ELSE 2
        END AS tier
    FROM touch_store
    WHERE estate_buy_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY estate_buy_id
        ORDER BY tier, date_added DESC NULLS LAST, updated_at DESC NULLS LAST, id DESC
    ) AS rn
    FROM ranked
)
SELECT estate_buy_id, id AS touch_id, CAST(tier AS INTEGER) AS tier, date_added, updated_at
FROM numbered
WHERE rn = 1
