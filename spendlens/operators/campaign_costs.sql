-- Daily campaign spend per cabinet with campaign and cabinet names (cabinets reduced per ID).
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
)
SELECT f.date, f.campaign_id, f.cabinet_id, max(f.campaign_name) AS campaign_name,
       coalesce(max(c.cabinet_name), f.cabinet_id) AS cabinet_name,
       CAST(sum(f.impressions) AS BIGINT) AS impressions, CAST(sum(f.clicks) AS BIGINT) AS clicks,
       CAST(sum(f.cost) AS DECIMAL(24, 6)) AS cost
FROM facts f
LEFT JOIN cabs c ON c.cabinet_id = f.cabinet_id
GROUP BY f.date, f.campaign_id, f.cabinet_id
