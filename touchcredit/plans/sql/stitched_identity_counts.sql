-- stitched_identity_counts: DuckDB statement over the input tables, used to check the Spark query.
SELECT count(DISTINCT stitched_user_key) AS distinct_users, count(DISTINCT quote_id) AS distinct_quotes,
       count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT CASE WHEN backend_status = 'won' THEN order_id END) AS won_orders,
       coalesce(round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100, 0.0) AS total_revenue FROM stitched
