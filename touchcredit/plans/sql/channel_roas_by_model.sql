-- channel_roas_by_model: DuckDB statement over the input tables, used to check the Spark query.
WITH s AS (SELECT 'meta' AS source, 'paid_social' AS medium, (SELECT (CAST(CAST(sum((CAST(floor((spend) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((spend) - floor((spend) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM (SELECT DISTINCT * FROM meta_ad_insights)) AS spend
           UNION ALL SELECT 'google', 'cpc', (SELECT (CAST(CAST(sum((CAST(floor((cost) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((cost) - floor((cost) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM (SELECT DISTINCT * FROM search_ad_clicks))),
v AS (SELECT s.source, s.medium, 'first_touch' AS model, s.spend, coalesce((SELECT (CAST(CAST(sum((CAST(floor((first_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((first_touch_revenue) - floor((first_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM cred x WHERE x.source = s.source AND x.medium = s.medium), 0.0) AS rev FROM s UNION ALL SELECT s.source, s.medium, 'last_touch' AS model, s.spend, coalesce((SELECT (CAST(CAST(sum((CAST(floor((last_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((last_touch_revenue) - floor((last_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM cred x WHERE x.source = s.source AND x.medium = s.medium), 0.0) AS rev FROM s UNION ALL SELECT s.source, s.medium, 'linear' AS model, s.spend, coalesce((SELECT (CAST(CAST(sum((CAST(floor((linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((linear_revenue) - floor((linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM cred x WHERE x.source = s.source AND x.medium = s.medium), 0.0) AS rev FROM s UNION ALL SELECT s.source, s.medium, 'position_based' AS model, s.spend, coalesce((SELECT (CAST(CAST(sum((CAST(floor((position_based_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((position_based_revenue) - floor((position_based_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM cred x WHERE x.source = s.source AND x.medium = s.medium), 0.0) AS rev FROM s UNION ALL SELECT s.source, s.medium, 'time_decay' AS model, s.spend, coalesce((SELECT (CAST(CAST(sum((CAST(floor((time_decay_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((time_decay_revenue) - floor((time_decay_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) FROM cred x WHERE x.source = s.source AND x.medium = s.medium), 0.0) AS rev FROM s)
SELECT source, medium, model, round((coalesce(spend, 0.0)) * 100) / 100 AS spend, round((rev) * 100) / 100 AS revenue,
       CASE WHEN spend = 0 THEN NULL ELSE rev / spend END AS roas FROM v
