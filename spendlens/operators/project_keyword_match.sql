-- Best housing-project keyword per candidate lead: lowest tier, longest key, then least key, cabinet, name.
WITH features AS (
    SELECT
        *,
        lower(trim(replace(coalesce(utm_source, ''), 'ё', 'е'), ' ')) AS source_norm,
        lower(trim(replace(coalesce(utm_medium, ''), 'ё', 'е'), ' ')) AS medium_norm,
        lower(trim(replace(coalesce(utm_campaign, ''), 'ё', 'е'), ' ')) AS campaign_norm,
        lower(trim(replace(coalesce(utm_content, ''), 'ё', 'е'), ' ')) AS content_norm,
        lower(trim(replace(coalesce(utm_term, ''), 'ё', 'е'), ' ')) AS term_norm,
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
), candidates AS (
    SELECT l.estate_buy_id AS buy_id, b.*
    FROM lead_store l
    JOIN features b ON b.estate_buy_id = l.estate_buy_id AND b.rn = 1
    WHERE l.created_at IS NOT NULL
      AND ((b.source_norm IN ('yandex', 'ya.direct', 'yandex_context', 'yandex_apartments', 'ya_apartments',
                              'realtyyandex')
            AND b.medium_norm IN ('cpc', 'cpc_search', 'cpc_mk', 'context', 'контекст'))
           OR strpos(b.t, 'cid:') > 0 OR strpos(b.t, 'gid:') > 0 OR strpos(b.t, 'phid:') > 0
           OR strpos(b.t, 'aid:') > 0)
), tiered AS (
    SELECT
        c.buy_id,
        p.project_key, p.project_name, p.cabinet_id, p.cabinet_name,
        CASE
            WHEN c.term_norm = p.project_key THEN 1
            WHEN c.term_norm LIKE '%' || p.project_key || '%' THEN 2
            WHEN c.campaign_norm LIKE '%' || p.project_key || '%' THEN 3
            WHEN c.content_norm LIKE '%' || p.project_key || '%' THEN 4
            WHEN c.t LIKE '%' || p.project_key || '%' THEN 5
            WHEN lower(trim(coalesce(c.channel_name, ''), ' ')) LIKE '%' || p.project_key || '%' THEN 9
        END AS tier
    FROM candidates c, project_map p
    WHERE p.project_key IS NOT NULL
), best AS (
    SELECT *, row_number() OVER (
        PARTITION BY buy_id
        ORDER BY tier, length(project_key) DESC, project_key, cabinet_id NULLS FIRST, project_name
    ) AS rn
    FROM tiered
    WHERE tier IS NOT NULL
)
SELECT buy_id, CAST(tier AS INTEGER) AS tier, project_key, project_name, cabinet_id, cabinet_name
FROM best
WHERE rn = 1
