-- repeat_purchase_customers: DuckDB statement over the input tables, used to check the Spark query.
WITH o AS (SELECT backend_user_id, order_id, max(revenue) AS r FROM conv GROUP BY 1, 2)
SELECT o.backend_user_id, count(*) AS orders, round(((CAST(CAST(sum((CAST(floor((o.r) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((o.r) - floor((o.r) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS revenue,
       (SELECT min(sale_at) FROM conv c WHERE c.backend_user_id = o.backend_user_id) AS first_sale_at,
       (SELECT max(sale_at) FROM conv c WHERE c.backend_user_id = o.backend_user_id) AS last_sale_at
FROM o GROUP BY o.backend_user_id HAVING count(*) >= 2
