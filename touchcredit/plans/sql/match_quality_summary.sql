-- match_quality_summary: DuckDB statement over the input tables, used to check the Spark query.
SELECT match_quality, count(*) AS stitched_rows, count(DISTINCT stitched_user_key) AS distinct_users,
       count(DISTINCT order_id) AS distinct_orders,
       CASE WHEN match_quality <> 'no_backend_match' THEN round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 END AS revenue
FROM stitched GROUP BY match_quality
