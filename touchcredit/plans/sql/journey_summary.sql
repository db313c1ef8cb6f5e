-- journey_summary: DuckDB statement over the input tables, used to check the Spark query.
SELECT count(*) AS journeys, round(((CAST(CAST(sum((CAST(floor((k.conversion_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((k.conversion_revenue) - floor((k.conversion_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS deduped_revenue,
       avg(CAST(coalesce(t.c, 0) AS DOUBLE)) AS avg_touchpoints
FROM (SELECT conversion_key, max(revenue) AS conversion_revenue FROM conv GROUP BY conversion_key) k LEFT JOIN (SELECT conversion_key, count(event_timestamp) AS c FROM pairs GROUP BY conversion_key) t
  ON t.conversion_key = k.conversion_key
