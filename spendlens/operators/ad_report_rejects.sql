-- Report lines and files that cannot be read, with the reason, over every landing.
WITH ws AS (
    -- The characters Python's str.isspace() accepts, stripped around bodies and used for blank lines.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), latest AS (SELECT * FROM ad_reports), kept AS (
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
    SELECT
        file_path,
        string_split(k[h], chr(9)) AS header,
        unnest(k[h + 1:]) AS line,
        unnest(range(h + 1, len(k) + 1)) AS line_no
    FROM located
    WHERE h IS NOT NULL
), judged AS (
    SELECT
        file_path,
        CASE
            WHEN len(string_split(line, chr(9))) <> len(header) THEN 'field_count'
            WHEN NOT coalesce(regexp_full_match(string_split(line, chr(9))[list_position(header, 'Date')],
                                                '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR TRY_CAST(string_split(line, chr(9))[list_position(header, 'Date')] AS DATE) IS NULL
                THEN 'bad_date'
        END AS reason,
        CAST(line_no AS INTEGER) AS line_no,
        line,
        CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count,
        CAST(len(header) AS INTEGER) AS expected_count
    FROM lines
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT
    file_path,
    CASE WHEN body_len = 0 THEN 'empty' ELSE 'no_header' END,
    CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)
FROM located
WHERE body_len = 0 OR (len(k) > 0 AND h IS NULL)
