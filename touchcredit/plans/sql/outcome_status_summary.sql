-- outcome_status_summary: DuckDB statement over the input tables, used to check the Spark query.
SELECT status, count(*) AS outcome_rows, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT quote_id) AS distinct_quotes, count(DISTINCT backend_user_id) AS distinct_users,
       round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS revenue
FROM crm_outcomes GROUP BY status
