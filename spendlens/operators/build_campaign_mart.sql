-- Daily campaign mart: spend and attributed leads joined on date and null-safe campaign and cabinet.
WITH s_ws AS (
    -- The characters Python's str.isspace() accepts, stripped around bodies and used for blank lines.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), s_latest AS (
    SELECT *
    FROM ad_reports
    WHERE report_day BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
    QUALIFY row_number() OVER (PARTITION BY cabinet_id, report_day, kind
                               ORDER BY landed_at DESC, file_path DESC) = 1
), s_kept AS (
    SELECT
        cabinet_id, report_day, kind, length(body) AS body_len,
        list_transform(
            list_filter(
                string_split(trim(body, w), chr(10)),
                lambda x: trim(x, w) <> ''
                    AND NOT starts_with(x, 'Total rows') AND NOT starts_with(x, 'Report name')
                    AND NOT starts_with(x, 'Report type') AND NOT starts_with(x, 'Date range')),
            lambda x: rtrim(x, chr(13))) AS k
    FROM s_latest, s_ws
), s_located AS (
    SELECT *, list_min(list_filter(range(1, len(k) + 1), lambda i: contains(k[i], chr(9)))) AS h
    FROM s_kept
), s_states AS (
    SELECT
        cabinet_id, report_day, kind,
        CASE
            WHEN body_len = 0 OR (len(k) > 0 AND h IS NULL) THEN 'failed'
            WHEN h IS NULL OR len(list_filter(k[h + 1:], lambda x: len(string_split(x, chr(9)))
                                              = len(string_split(k[h], chr(9))))) = 0 THEN 'empty'
            ELSE 'ok'
        END AS state
    FROM s_located
), s_expected AS (
    SELECT login, coalesce(nullif(cabinet_id, ''), login) AS cabinet_id, CAST(d AS DATE) AS day
    FROM ad_accounts, generate_series(DATE '2026-07-01', DATE '2026-07-31', INTERVAL 1 DAY) AS g(d)
), s_joined AS (
    SELECT
        e.login, e.cabinet_id, e.day,
        coalesce(max(s.state) FILTER (WHERE s.kind = 'campaign'), 'missing') AS campaign_state,
        coalesce(max(s.state) FILTER (WHERE s.kind = 'placement'), 'missing') AS placement_state,
        coalesce(max(s.state) FILTER (WHERE s.kind = 'criterion'), 'missing') AS criterion_state
    FROM s_expected e
    LEFT JOIN s_states s ON s.cabinet_id = e.cabinet_id AND s.report_day = e.day
    GROUP BY e.login, e.cabinet_id, e.day
), s_complete AS (
    SELECT DISTINCT cabinet_id, day FROM s_joined
    WHERE campaign_state IN ('ok', 'empty') AND placement_state IN ('ok', 'empty')
      AND criterion_state IN ('ok', 'empty')
),
ws AS (
    -- The characters Python's str.isspace() accepts, stripped around bodies and used for blank lines.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), latest AS (
    SELECT *
    FROM ad_reports
    WHERE kind = 'campaign' AND report_day BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
      AND (cabinet_id, report_day) IN (SELECT (cabinet_id, day) FROM s_complete)
    QUALIFY row_number() OVER (PARTITION BY cabinet_id, report_day, kind
                               ORDER BY landed_at DESC, file_path DESC) = 1
), kept AS (
    SELECT
        file_path,
        cabinet_id,
        list_transform(
            list_filter(
                string_split(trim(body, w), chr(10)),
                lambda x: trim(x, w) <> ''
                    AND NOT starts_with(x, 'Total rows') AND NOT starts_with(x, 'Report name')
                    AND NOT starts_with(x, 'Report type') AND NOT starts_with(x, 'Date range')),
            lambda x: rtrim(x, chr(13))) AS k
    FROM latest, ws
), located AS (
    SELECT *, list_min(list_filter(range(1, len(k) + 1), lambda i: contains(k[i], chr(9)))) AS h
    FROM kept
), lines AS (
    SELECT
        cabinet_id,
        string_split(k[h], chr(9)) AS header,
        string_split(unnest(k[h + 1:]), chr(9)) AS parts
    FROM located
    WHERE h IS NOT NULL
), fields AS (
    SELECT
        cabinet_id,
        parts[list_position(header, 'Date')] AS f_date,
        coalesce(parts[list_position(header, 'CampaignId')], '') AS raw_id,
        coalesce(parts[list_position(header, 'CampaignName')], '') AS raw_name,
        coalesce(parts[list_position(header, 'CampaignType')], '') AS raw_type,
        parts[list_position(header, 'Impressions')] AS f_impressions,
        parts[list_position(header, 'Clicks')] AS f_clicks,
        parts[list_position(header, 'Cost')] AS f_cost
    FROM lines
    WHERE len(parts) = len(header)
), typed AS (
    SELECT
        cabinet_id,
        CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_date AS DATE) END AS date,
        raw_id, raw_name, raw_type,
        CASE WHEN regexp_full_match(trim(f_impressions), '[+-]?[0-9]+') THEN TRY_CAST(f_impressions AS BIGINT) END
            AS impressions,
        CASE WHEN regexp_full_match(trim(f_clicks), '[+-]?[0-9]+') THEN TRY_CAST(f_clicks AS BIGINT) END AS clicks,
        CAST(coalesce(TRY_CAST(f_cost AS DECIMAL(32, 6)), 0) / 1000000 AS DECIMAL(24, 6)) AS cost
    FROM fields
), grouped AS (
    SELECT
        date, cabinet_id, raw_id, raw_name, raw_type,
        coalesce(CASE WHEN regexp_full_match(trim(raw_id), '[+-]?[0-9]+') THEN TRY_CAST(raw_id AS BIGINT) END, 0)
            AS campaign_id,
        CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
        CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
        CAST(sum(cost) AS DECIMAL(24, 6)) AS cost
    FROM typed
    WHERE date IS NOT NULL
    GROUP BY ALL
), facts AS (
SELECT date, cabinet_id, campaign_id, raw_name AS campaign_name, raw_type AS campaign_type, impressions, clicks, cost
FROM grouped
QUALIFY row_number() OVER (PARTITION BY date, cabinet_id, campaign_id
                           ORDER BY raw_id DESC, raw_name DESC, raw_type DESC) = 1
)
, cabs AS (
    SELECT cabinet_id, max(cabinet_name) AS cabinet_name FROM cabinets GROUP BY cabinet_id
), costs AS (
SELECT f.date, f.campaign_id, f.cabinet_id, max(f.campaign_name) AS campaign_name,
       coalesce(max(c.cabinet_name), f.cabinet_id) AS cabinet_name,
       CAST(sum(f.impressions) AS BIGINT) AS impressions, CAST(sum(f.clicks) AS BIGINT) AS clicks,
       CAST(sum(f.cost) AS DECIMAL(24, 6)) AS cost
FROM facts f
LEFT JOIN cabs c ON c.cabinet_id = f.cabinet_id
GROUP BY f.date, f.campaign_id, f.cabinet_id
),
features AS (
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

), matched AS (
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
), live AS (
    SELECT * FROM matched WHERE coalesce(lower(trim(status_norm, ' ')), '') <> 'удалено'
), status_counts AS (
    SELECT lead_date, campaign_id, cabinet_id, status_human, count(*) AS n
    FROM live
    WHERE status_human IS NOT NULL
    GROUP BY ALL
), most_frequent AS (
    SELECT lead_date, campaign_id, cabinet_id, status_human AS frequent_status
    FROM status_counts
    QUALIFY row_number() OVER (PARTITION BY lead_date, campaign_id, cabinet_id ORDER BY n DESC, status_human) = 1
), lc_grouped AS (
    SELECT
        lead_date, campaign_id, cabinet_id,
        max(campaign_name) AS campaign_name,
        max(cabinet_name) AS cabinet_name,
        CAST(count(*) AS BIGINT) AS total_leads,
        CAST(sum(is_target) AS BIGINT) AS lead,
        CAST(count(DISTINCT CASE WHEN deal_id > 0 THEN buy_id END) AS BIGINT) AS total_deals,
        CAST(sum(deal_sum) AS DECIMAL(24, 6)) AS total_deal_sum,
        coalesce(
            max(status_human) FILTER (WHERE status_norm = 'сделка проведена'),
            max(status_human) FILTER (WHERE status_norm = 'сделка совершена'),
            max(status_human) FILTER (WHERE status_norm = 'бронь'),
            max(status_human) FILTER (WHERE status_norm = 'сделка в работе'),
            max(status_human) FILTER (WHERE status_norm = 'подбор')) AS priority_status,
        min(utm_source) AS utm_source,
        min(utm_medium) AS utm_medium,
        min(project_name) AS project_name,
        min(match_status) AS match_status,
        min(match_method) AS match_method
    FROM live
    GROUP BY lead_date, campaign_id, cabinet_id
), leadcounts AS (
SELECT
    g.lead_date AS date, g.campaign_id, g.cabinet_id, g.campaign_name, g.cabinet_name, g.total_leads, g.lead,
    g.total_deals, g.total_deal_sum, coalesce(g.priority_status, m.frequent_status) AS status_human,
    g.utm_source, g.utm_medium, g.project_name, g.match_status, g.match_method
FROM lc_grouped g
LEFT JOIN most_frequent m
  ON m.lead_date = g.lead_date
 AND m.campaign_id IS NOT DISTINCT FROM g.campaign_id
 AND m.cabinet_id IS NOT DISTINCT FROM g.cabinet_id
)
SELECT
    coalesce(c.date, l.date) AS date,
    CAST(CASE WHEN c.date IS NOT NULL THEN c.campaign_id ELSE l.campaign_id END AS VARCHAR) AS campaign_id,
    CASE WHEN c.date IS NOT NULL THEN c.campaign_name ELSE l.campaign_name END AS campaign_name,
    CASE WHEN c.date IS NOT NULL THEN c.cabinet_id ELSE l.cabinet_id END AS cabinet_id,
    CASE WHEN c.date IS NOT NULL THEN c.cabinet_name ELSE l.cabinet_name END AS cabinet_name,
    '' AS placement, '' AS device, '0' AS ad_group_id, '--' AS ad_group_name, '0' AS criterion_id, '---' AS criterion,
    CAST(coalesce(c.impressions, 0) AS BIGINT) AS impressions,
    CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks,
    CAST(coalesce(c.cost, 0) AS DECIMAL(24, 6)) AS cost,
    CAST(coalesce(l.total_leads, 0) AS BIGINT) AS total_leads,
    CAST(coalesce(l.lead, 0) AS BIGINT) AS lead,
    CAST(coalesce(l.total_deals, 0) AS BIGINT) AS total_deals,
    CAST(coalesce(l.total_deal_sum, 0) AS DECIMAL(24, 6)) AS total_deal_sum,
    l.status_human, l.utm_source, l.utm_medium, l.project_name, l.match_status, l.match_method,
    CASE
        WHEN (CASE WHEN c.date IS NOT NULL THEN c.campaign_name ELSE l.campaign_name END)
             = 'Yandex / без распознанной кампании' THEN 'unresolved_yandex'
        WHEN coalesce(c.impressions, 0) = 0 AND coalesce(c.clicks, 0) = 0 AND coalesce(c.cost, 0) = 0
             AND coalesce(l.total_leads, 0) > 0 THEN 'crm_leads_without_spend'
        WHEN coalesce(c.cost, 0) > 0 AND coalesce(l.total_leads, 0) = 0 THEN 'paid_campaign_no_leads'
        WHEN coalesce(c.cost, 0) > 0 THEN 'paid_campaign_with_leads'
        ELSE 'other'
    END AS row_type,
    TIMESTAMP '2026-08-01 03:00:00' AS created_at
FROM costs c
FULL OUTER JOIN leadcounts l
  ON c.date = l.date
 AND c.campaign_id IS NOT DISTINCT FROM l.campaign_id
 AND c.cabinet_id IS NOT DISTINCT FROM l.cabinet_id
