-- search_ad_daily_efficiency: DuckDB statement over the input tables, used to check the Spark query.
WITH c AS (SELECT DISTINCT * FROM search_ad_clicks),
g AS (SELECT DISTINCT gclid FROM web_events WHERE gclid IS NOT NULL)
SELECT campaign_id, date, count(*) AS clicks, round((CAST(CAST(sum((CAST(floor((cost) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((cost) - floor((cost) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) * 100) / 100 AS cost,
       round(((CAST(CAST(sum((CAST(floor((cost) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((cost) - floor((cost) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) / nullif(count(*), 0)) * 100) / 100 AS cpc,
       count(*) FILTER (WHERE gclid IN (SELECT gclid FROM g)) AS landed_clicks,
       count(*) FILTER (WHERE gclid IN (SELECT gclid FROM g)) / count(*) AS land_rate,
       count(*) FILTER (WHERE reported_conversion) AS reported_conversions
FROM c GROUP BY campaign_id, date
