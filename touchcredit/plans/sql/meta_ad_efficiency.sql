-- meta_ad_efficiency: DuckDB statement over the input tables, used to check the Spark query.
WITH m AS (SELECT DISTINCT * FROM meta_ad_insights),
a AS (SELECT campaign_id, date_start, (CAST(CAST(sum((CAST(floor((spend) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((spend) - floor((spend) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks,
             sum(reported_leads) AS reported_leads, sum(reported_sales) AS reported_sales FROM m GROUP BY 1, 2)
SELECT campaign_id, date_start, spend, CAST(impressions AS BIGINT) AS impressions, CAST(clicks AS BIGINT) AS clicks,
       round((clicks / nullif(impressions, 0)) * 10000) / 10000 AS ctr,
       round((spend / nullif(clicks, 0)) * 100) / 100 AS cpc,
       round((spend * 1000.0 / nullif(impressions, 0)) * 100) / 100 AS cpm,
       CAST(reported_leads AS BIGINT) AS reported_leads, CAST(reported_sales AS BIGINT) AS reported_sales
FROM a
