-- Duplicated keys of the lead and touch extracts.
WITH l AS (SELECT estate_buy_id AS k, count(*) AS n FROM crm_leads GROUP BY 1),
     t AS (SELECT id AS k, count(*) AS n FROM crm_touches GROUP BY 1)
SELECT 'crm_leads' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicates,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS rows_removed
FROM l
UNION ALL
SELECT 'crm_touches', CAST(sum(n) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT)
FROM t
