-- revenue_report_with_subtotals: DuckDB statement over the input tables, used to check the Spark query.
WITH rows AS (
    SELECT CAST(c.sale_at AS DATE) AS sale_date, coalesce(m.channel_group, 'Unmapped') AS channel_group, c.source, c.medium,
           nullif(regexp_extract(full_page_url, '^[^?]*[?]([^&]*&)*?(utm_campaign=[^&]*)', 2), '')[14:] AS utm_campaign, c.conversion_key, CAST(round(c.linear_revenue * 100) AS BIGINT) AS cents
    FROM cred c LEFT JOIN channel_map m
      ON lower(trim(c.source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = m.source AND lower(trim(c.medium, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = m.medium),
reports AS (
    SELECT 'total' AS level, NULL::DATE AS sale_date, NULL AS channel_group, NULL AS source, NULL AS medium, NULL AS utm_campaign,
           count(DISTINCT conversion_key) AS sales, count(*) AS touchpoints, sum(cents) AS cents FROM rows
    UNION ALL SELECT 'day', sale_date, NULL, NULL, NULL, NULL, count(DISTINCT conversion_key), count(*), sum(cents) FROM rows GROUP BY sale_date
    UNION ALL SELECT 'group', sale_date, channel_group, NULL, NULL, NULL, count(DISTINCT conversion_key), count(*), sum(cents)
    FROM rows GROUP BY sale_date, channel_group
    UNION ALL SELECT 'channel', sale_date, channel_group, source, medium, NULL, count(DISTINCT conversion_key), count(*), sum(cents)
    FROM rows GROUP BY sale_date, channel_group, source, medium
    UNION ALL SELECT 'campaign', sale_date, channel_group, source, medium, utm_campaign, count(DISTINCT conversion_key), count(*), sum(cents)
    FROM rows GROUP BY sale_date, channel_group, source, medium, utm_campaign)
SELECT * EXCLUDE (cents), cents / 100.0::DOUBLE AS linear_revenue FROM reports WHERE touchpoints > 0
