-- Completeness of the three reports for every account and day of July 2026.
WITH ws AS (
    -- The characters Python's str.isspace() accepts, stripped around bodies and used for blank lines.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), latest AS (
    SELECT *
    FROM ad_reports
    WHERE report_day BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
    QUALIFY row_number() OVER (PARTITION BY cabinet_id, report_day, kind
                               ORDER BY landed_at DESC, file_path DESC) = 1
), kept AS (
    SELECT
        cabinet_id, report_day, kind, length(body) AS body_len,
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
), states AS (
    SELECT
        cabinet_id, report_day, kind,
        CASE
            WHEN body_len = 0 OR (len(k) > 0 AND h IS NULL) THEN 'failed'
            WHEN h IS NULL OR len(list_filter(k[h + 1:], lambda x: len(string_split(x, chr(9)))
                                              = len(string_split(k[h], chr(9))))) = 0 THEN 'empty'
            ELSE 'ok'
        END AS state
    FROM located
), expected AS (
    SELECT login, coalesce(nullif(cabinet_id, ''), login) AS cabinet_id, CAST(d AS DATE) AS day
    FROM ad_accounts, generate_series(DATE '2026-07-01', DATE '2026-07-31', INTERVAL 1 DAY) AS g(d)
), joined AS (
    SELECT
        e.login, e.cabinet_id, e.day,
        coalesce(max(s.state) FILTER (WHERE s.kind = 'campaign'), 'missing') AS campaign_state,
        coalesce(max(s.state) FILTER (WHERE s.kind = 'placement'), 'missing') AS placement_state,
        coalesce(max(s.state) FILTER (WHERE s.kind = 'criterion'), 'missing') AS criterion_state
    FROM expected e
    LEFT JOIN states s ON s.cabinet_id = e.cabinet_id AND s.report_day = e.day
    GROUP BY e.login, e.cabinet_id, e.day
)
SELECT
    login, cabinet_id, day, campaign_state, placement_state, criterion_state,
    campaign_state IN ('ok', 'empty') AND placement_state IN ('ok', 'empty') AND criterion_state IN ('ok', 'empty')
        AS complete
FROM joined
