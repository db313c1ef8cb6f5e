-- orders_missing_on_web: DuckDB statement over the input tables, used to check the Spark query.
SELECT c.conversion_key, max(c.backend_user_id) AS backend_user_id, max(c.revenue) AS revenue,
       bool_or(EXISTS (SELECT 1 FROM web_events e WHERE e.quote_number_after_generated = c.quote_id OR e.user_id_ui = c.backend_user_id)) AS other_match
FROM conv c
WHERE NOT EXISTS (SELECT 1 FROM web_events e WHERE e.order_id_after_generated = c.order_id)
GROUP BY c.conversion_key
