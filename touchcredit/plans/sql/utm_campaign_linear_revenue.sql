-- utm_campaign_linear_revenue: DuckDB statement over the input tables, used to check the Spark query.
SELECT nullif(regexp_extract(full_page_url, '^[^?]*[?]([^&]*&)*?(utm_campaign=[^&]*)', 2), '')[14:] AS utm_campaign, count(*) AS touchpoints,
       round(((CAST(CAST(sum((CAST(floor((linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((linear_revenue) - floor((linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS linear_revenue
FROM cred GROUP BY 1
