-- acquisition_cohort_value: DuckDB statement over the input tables, used to check the Spark query.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY backend_user_id
                                 ORDER BY event_timestamp, source NULLS LAST, medium NULLS LAST) AS k
    FROM pairs WHERE sale_at IS NOT NULL AND event_timestamp IS NOT NULL),
customers AS (SELECT backend_user_id, event_timestamp AS first_touch, source, medium,
                     CAST(date_trunc('week', event_timestamp) AS DATE) AS cohort_week FROM ranked WHERE k = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, source, medium) AS cohort_customers FROM customers),
orders AS (SELECT backend_user_id, order_id, max(revenue) AS revenue, max(margin) AS margin, max(sale_at) AS sale_at
           FROM conv WHERE sale_at IS NOT NULL GROUP BY 1, 2)
SELECT cohort_week, source, medium,
       CAST(floor((epoch_us(sale_at) - epoch_us(first_touch)) / 604800000000.0) AS BIGINT) AS weeks_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT backend_user_id) AS buyers, count(*) AS orders,
       round(fsum(revenue) * 100) / 100 AS revenue, round(fsum(margin) * 100) / 100 AS margin
FROM orders JOIN sized USING (backend_user_id) GROUP BY 1, 2, 3, 4
