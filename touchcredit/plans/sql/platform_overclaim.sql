-- platform_overclaim: DuckDB statement over the input tables, used to check the Spark query.
WITH t AS (
  SELECT 'social' AS platform, (SELECT coalesce(sum(reported_sales), 0) FROM (SELECT DISTINCT * FROM meta_ad_insights)) AS reported,
         (SELECT count(DISTINCT conversion_key) FROM touch WHERE source = 'meta' AND medium = 'paid_social') AS backend
  UNION ALL
  SELECT 'search', (SELECT count(*) FILTER (WHERE reported_conversion) FROM (SELECT DISTINCT * FROM search_ad_clicks)),
         (SELECT count(DISTINCT conversion_key) FROM touch WHERE source = 'google' AND medium = 'cpc'))
SELECT platform, CAST(reported AS BIGINT) AS reported, CAST(backend AS BIGINT) AS backend,
       CASE WHEN backend = 0 THEN NULL ELSE reported / backend END AS overclaim_ratio FROM t
