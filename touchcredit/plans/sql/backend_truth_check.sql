-- backend_truth_check: DuckDB statement over the input tables, used to check the Spark query.
SELECT c.*, s.* FROM
 (SELECT count(*) AS conversion_rows, count(DISTINCT order_id) AS conversion_orders,
         coalesce(round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100, 0.0) AS conversion_revenue FROM conv) c,
 (SELECT count(*) AS stitched_won_rows, count(DISTINCT order_id) AS stitched_won_orders,
         count(DISTINCT quote_id) AS stitched_won_quotes, count(DISTINCT stitched_user_key) AS stitched_won_users,
         coalesce(round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100, 0.0) AS stitched_won_revenue
  FROM stitched WHERE backend_status = 'won' AND revenue > 0) s
