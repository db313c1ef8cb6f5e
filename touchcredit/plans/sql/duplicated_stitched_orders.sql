-- duplicated_stitched_orders: DuckDB statement over the input tables, used to check the Spark query.
SELECT order_id, backend_status, max(revenue) AS true_revenue, count(*) AS row_count,
       round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS inflated_revenue
FROM stitched WHERE backend_status = 'won' AND revenue > 0 AND order_id IS NOT NULL
GROUP BY order_id, backend_status HAVING count(*) > 1
ORDER BY row_count DESC, order_id ASC NULLS LAST, backend_status ASC NULLS LAST LIMIT 20
