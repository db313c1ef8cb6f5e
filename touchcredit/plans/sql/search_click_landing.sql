-- search_click_landing: DuckDB statement over the input tables, used to check the Spark query.
WITH c AS (SELECT DISTINCT * FROM search_ad_clicks)
SELECT campaign_id, count(*) AS clicks, round(((CAST(CAST(sum((CAST(floor((cost) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((cost) - floor((cost) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS cost,
       count(*) FILTER (WHERE gclid IN (SELECT gclid FROM web_events WHERE gclid IS NOT NULL)) AS landed_clicks,
       count(*) FILTER (WHERE gclid IN (SELECT gclid FROM web_events WHERE gclid IS NOT NULL)) / count(*) AS land_rate
FROM c GROUP BY campaign_id
