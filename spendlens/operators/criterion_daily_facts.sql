-- Daily criterion facts from the latest landing of every criterion report, parsed from the TSV body.
WITH ws AS (
    -- The characters Python's str.isspace() accepts, stripped around bodies and used for blank lines.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), latest AS (
    SELECT *
    FROM ad_reports
    WHERE kind = 'criterion'
    QUALIFY row_number() OVER (PARTITION BY cabinet_id, report_day, kind
                               ORDER BY landed_at DESC, file_path DESC) = 1
), kept AS (
    SELECT
        file_path,
        cabinet_id,
        length(body) AS body_len,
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
)
, lines AS (
    SELECT cabinet_id, string_split(k[h], chr(9)) AS header, string_split(unnest(k[h + 1:]), chr(9)) AS parts
    FROM located
    WHERE h IS NOT NULL
), fields AS (
    SELECT
        cabinet_id,
        parts[list_position(header, 'Date')] AS f_date,
        coalesce(parts[list_position(header, 'CampaignId')], '') AS raw_CampaignId,
        coalesce(parts[list_position(header, 'CampaignName')], '') AS raw_CampaignName,
        coalesce(parts[list_position(header, 'CampaignType')], '') AS raw_CampaignType,
        coalesce(parts[list_position(header, 'AdGroupId')], '') AS raw_AdGroupId,
        coalesce(parts[list_position(header, 'AdGroupName')], '') AS raw_AdGroupName,
        coalesce(parts[list_position(header, 'CriterionId')], '') AS raw_CriterionId,
        coalesce(parts[list_position(header, 'Criterion')], '') AS raw_Criterion,
        coalesce(parts[list_position(header, 'Device')], '') AS raw_Device,
        parts[list_position(header, 'Impressions')] AS f_impressions,
        parts[list_position(header, 'Clicks')] AS f_clicks,
        parts[list_position(header, 'Cost')] AS f_cost
    FROM lines
    WHERE len(parts) = len(header)
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_date AS DATE) END AS date,
        coalesce(CASE WHEN regexp_full_match(trim(f_impressions), '[+-]?[0-9]+') THEN TRY_CAST(f_impressions AS BIGINT) END, 0) AS impressions,
        coalesce(CASE WHEN regexp_full_match(trim(f_clicks), '[+-]?[0-9]+') THEN TRY_CAST(f_clicks AS BIGINT) END, 0) AS clicks,
        CAST(coalesce(TRY_CAST(f_cost AS DECIMAL(32, 6)), 0) / 1000000 AS DECIMAL(24, 6)) AS cost
    FROM fields
), grouped AS (
    SELECT
        date, cabinet_id, raw_CampaignId, raw_CampaignName, raw_CampaignType, raw_AdGroupId, raw_AdGroupName, raw_CriterionId, raw_Criterion, raw_Device,
        coalesce(CASE WHEN regexp_full_match(trim(raw_CampaignId), '[+-]?[0-9]+') THEN TRY_CAST(raw_CampaignId AS BIGINT) END, 0) AS campaign_id,
        coalesce(CASE WHEN regexp_full_match(trim(raw_AdGroupId), '[+-]?[0-9]+') THEN TRY_CAST(raw_AdGroupId AS BIGINT) END, 0) AS ad_group_id,
        coalesce(CASE WHEN regexp_full_match(trim(raw_CriterionId), '[+-]?[0-9]+') THEN TRY_CAST(raw_CriterionId AS BIGINT) END, 0) AS criterion_id,
        CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(cost) AS DECIMAL(24, 6)) AS cost
    FROM typed
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT date, cabinet_id, campaign_id, ad_group_id, criterion_id, raw_Device AS device,
       raw_CampaignName AS campaign_name, raw_CampaignType AS campaign_type, raw_AdGroupName AS ad_group_name,
       raw_Criterion AS criterion, impressions, clicks, cost
FROM grouped
QUALIFY row_number() OVER (
    PARTITION BY date, cabinet_id, campaign_id, ad_group_id, criterion_id, raw_Device
    ORDER BY raw_CampaignId DESC, raw_CampaignName DESC, raw_CampaignType DESC, raw_AdGroupId DESC, raw_AdGroupName DESC, raw_CriterionId DESC, raw_Criterion DESC, raw_Device DESC
) = 1
