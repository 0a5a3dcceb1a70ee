-- Campaign, ad group and phrase IDs parsed from the best touch of every lead with status flags.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY estate_buy_id
            ORDER BY
                CASE
                    WHEN lower(trim(coalesce(utm_source, ''), ' ')) IN
                         ('yandex', 'ya.direct', 'yandex_context', 'yandex_apartments', 'ya_apartments', 'realtyyandex')
                      OR coalesce(strpos(lower(utm_campaign), 'cid:') > 0, false)
                      OR coalesce(strpos(lower(utm_campaign), 'gid:') > 0, false)
                      OR coalesce(strpos(lower(utm_content), 'cid:') > 0, false)
                      OR coalesce(strpos(lower(utm_content), 'gid:') > 0, false)
                    THEN 1 ELSE 2
                END,
                date_added DESC NULLS LAST, updated_at DESC NULLS LAST, id DESC
        ) AS rn,
        lower(replace(
            coalesce(channel_type, '') || '|' || coalesce(channel_name, '') || '|' || coalesce(channel_medium, '')
            || '|' || coalesce(utm_source, '') || '|' || coalesce(utm_medium, '') || '|' || coalesce(utm_campaign, '')
            || '|' || coalesce(utm_content, '') || '|' || coalesce(utm_term, '') || '|' || coalesce(utm_keyword, '')
            || '|' || coalesce(utm_campaign_id, '') || '|' || coalesce(utm_ad_id, '') || '|' || coalesce(utm_phrase_id, ''),
            'ё', 'е')) AS t
    FROM touch_store
    WHERE estate_buy_id IS NOT NULL
)
SELECT
    l.estate_buy_id AS buy_id,
    b.id AS touch_id,
    TRY_CAST(coalesce(
        nullif(regexp_extract(b.t, 'cid:([0-9]+)', 1), ''),
        nullif(regexp_extract(b.t, 'campaign_id:([0-9]+)', 1), ''),
        nullif(b.utm_campaign_id, '')) AS BIGINT) AS parsed_campaign_id,
    TRY_CAST(nullif(regexp_extract(b.t, 'gid:([0-9]+)', 1), '') AS BIGINT) AS parsed_ad_group_id,
    TRY_CAST(coalesce(
        nullif(regexp_extract(b.t, 'phid:([0-9]+)', 1), ''),
        nullif(b.utm_phrase_id, '')) AS BIGINT) AS parsed_phrase_id
FROM lead_store l
JOIN ranked b ON b.estate_buy_id = l.estate_buy_id AND b.rn = 1
WHERE l.created_at IS NOT NULL
