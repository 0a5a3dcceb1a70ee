-- Leads whose best touch is a paid-search click (source and medium) or carries a tracking token.
WITH features AS (
    SELECT
        *,
        lower(trim(replace(coalesce(utm_source, ''), 'ё', 'е'), ' ')) AS source_norm,
        lower(trim(replace(coalesce(utm_medium, ''), 'ё', 'е'), ' ')) AS medium_norm,
        lower(replace(
            coalesce(channel_type, '') || '|' || coalesce(channel_name, '') || '|' || coalesce(channel_medium, '')
            || '|' || coalesce(utm_source, '') || '|' || coalesce(utm_medium, '') || '|' || coalesce(utm_campaign, '')
            || '|' || coalesce(utm_content, '') || '|' || coalesce(utm_term, '') || '|' || coalesce(utm_keyword, '')
            || '|' || coalesce(utm_campaign_id, '') || '|' || coalesce(utm_ad_id, '') || '|' || coalesce(utm_phrase_id, ''),
            'ё', 'е')) AS t,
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
        ) AS rn
    FROM touch_store
    WHERE estate_buy_id IS NOT NULL
), judged AS (
    SELECT
        l.estate_buy_id AS buy_id,
        b.id AS touch_id,
        CASE
            WHEN b.source_norm IN ('yandex', 'ya.direct', 'yandex_context', 'yandex_apartments', 'ya_apartments',
                                   'realtyyandex')
             AND b.medium_norm IN ('cpc', 'cpc_search', 'cpc_mk', 'context', 'контекст') THEN 'source_medium'
            WHEN strpos(b.t, 'cid:') > 0 OR strpos(b.t, 'gid:') > 0 OR strpos(b.t, 'phid:') > 0
              OR strpos(b.t, 'aid:') > 0 THEN 'token'
        END AS reason
    FROM lead_store l
    JOIN features b ON b.estate_buy_id = l.estate_buy_id AND b.rn = 1
    WHERE l.created_at IS NOT NULL
)
SELECT buy_id, touch_id, reason FROM judged WHERE reason IS NOT NULL
