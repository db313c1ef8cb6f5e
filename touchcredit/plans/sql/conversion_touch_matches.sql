-- conversion_touch_matches: DuckDB statement over the input tables, used to check the Spark query.
SELECT conversion_key, backend_user_id, quote_id, order_id, revenue, event_timestamp, source, medium, event_name,
       gclid, fbclid, match_quality FROM pairs
UNION ALL
SELECT c.conversion_key, c.backend_user_id, c.quote_id, c.order_id, c.revenue, NULL, NULL, NULL, NULL, NULL, NULL, 'no_match'
FROM conv c WHERE NOT EXISTS (
  SELECT 1 FROM web_events e WHERE e.order_id_after_generated = c.order_id
     OR e.quote_number_after_generated = c.quote_id OR e.user_id_ui = c.backend_user_id)
