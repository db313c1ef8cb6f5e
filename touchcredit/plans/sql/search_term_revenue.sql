-- search_term_revenue: DuckDB statement over the input tables, used to check the Spark query.
WITH c AS (SELECT DISTINCT * FROM search_ad_clicks),
k AS (SELECT keyword_text, count(*) AS clicks, (CAST(CAST(sum((CAST(floor((cost) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((cost) - floor((cost) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS cost FROM c GROUP BY 1),
r AS (SELECT c.keyword_text, (CAST(CAST(sum((CAST(floor((cr.linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((cr.linear_revenue) - floor((cr.linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS revenue FROM c JOIN cred cr ON cr.gclid = c.gclid GROUP BY 1)
SELECT k.keyword_text, k.clicks, round((k.cost) * 100) / 100 AS cost, round((coalesce(r.revenue, 0.0)) * 100) / 100 AS revenue,
       CASE WHEN k.cost = 0 THEN NULL ELSE coalesce(r.revenue, 0.0) / k.cost END AS roas
FROM k LEFT JOIN r ON k.keyword_text IS NOT DISTINCT FROM r.keyword_text
