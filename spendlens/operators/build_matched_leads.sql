-- Every candidate lead attributed to a campaign, cabinet and project from its best touch (run 2026-08-01 03:00 local).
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
), flags AS (
    SELECT
        estate_buy_id AS buy_id,
        CAST(created_at AS DATE) AS lead_date,
        created_at AS lead_created_at,
        date_modified,
        updated_at AS buy_updated_at,
        coalesce(nullif(custom_status_name, ''), nullif(status_name, ''), '') AS status_human,
        deal_id,
        CAST(coalesce(deal_sum, 0) AS DECIMAL(24, 6)) AS deal_sum
    FROM lead_store
    WHERE created_at IS NOT NULL
), cab_names AS (
    SELECT cabinet_id, max(cabinet_name) AS cab_name FROM project_map WHERE cabinet_id IS NOT NULL GROUP BY 1
), parsed AS (
    SELECT
        c.*,
        TRY_CAST(coalesce(
            nullif(regexp_extract(c.t, 'cid:([0-9]+)', 1), ''),
            nullif(regexp_extract(c.t, 'campaign_id:([0-9]+)', 1), ''),
            nullif(c.utm_campaign_id, '')) AS BIGINT) AS parsed_campaign_id,
        TRY_CAST(nullif(regexp_extract(c.t, 'gid:([0-9]+)', 1), '') AS BIGINT) AS parsed_ad_group_id,
        TRY_CAST(coalesce(
            nullif(regexp_extract(c.t, 'phid:([0-9]+)', 1), ''),
            nullif(c.utm_phrase_id, '')) AS BIGINT) AS parsed_phrase_id
    FROM candidates c
)
SELECT
    f.buy_id, f.lead_date, f.lead_created_at, f.date_modified, f.buy_updated_at,
    k.campaign_id,
    CASE WHEN k.campaign_id IS NOT NULL THEN k.campaign_name ELSE 'Yandex / без распознанной кампании' END
        AS campaign_name,
    coalesce(CAST(k.cabinet_id AS VARCHAR), b.cabinet_id) AS cabinet_id,
    coalesce(n.cab_name, b.cabinet_name) AS cabinet_name,
    coalesce(b.project_name, n.cab_name, b.cabinet_name) AS project_name,
    f.status_human,
    lower(trim(f.status_human, ' ')) AS status_norm,
    CASE WHEN lower(trim(f.status_human, ' ')) IN
         ('подбор', 'бронь', 'сделка в работе', 'сделка проведена', 'сделка совершена') THEN 1 ELSE 0 END AS is_target,
    f.deal_id, f.deal_sum,
    p.channel_type, p.channel_name, p.channel_medium, p.utm_source, p.utm_medium, p.utm_campaign, p.utm_content,
    p.utm_term, p.utm_keyword, p.utm_campaign_id, p.utm_ad_id, p.utm_phrase_id,
    p.parsed_campaign_id, p.parsed_ad_group_id, p.parsed_phrase_id,
    p.t AS all_utm_text,
    CASE WHEN k.campaign_id IS NOT NULL THEN 'matched_campaign'
         WHEN b.cabinet_id IS NOT NULL THEN 'unresolved_campaign_cabinet_matched'
         ELSE 'unresolved_campaign' END AS match_status,
    CASE WHEN k.campaign_id IS NOT NULL THEN 'campaign_id_from_utm_tokens'
         WHEN b.cabinet_id IS NOT NULL THEN 'campaign_not_resolved / cabinet_by_project_key'
         ELSE 'campaign_not_resolved / cabinet_not_resolved' END AS match_method,
    'macro_estate_buys_utm' AS utm_source_table,
    TIMESTAMPTZ '2026-07-31 22:00:00+00' AS loaded_at
FROM parsed p
JOIN flags f ON f.buy_id = p.buy_id
LEFT JOIN campaigns k ON k.campaign_id = p.parsed_campaign_id
LEFT JOIN cab_names n ON n.cabinet_id = CAST(k.cabinet_id AS VARCHAR)
LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.buy_id = p.buy_id
