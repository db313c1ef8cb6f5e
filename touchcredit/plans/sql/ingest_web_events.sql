-- ingest_web_events: DuckDB statement over the input tables, used to check the Spark query.
SELECT 'missing_timestamp' AS rule, count(*) FILTER (WHERE event_timestamp IS NULL) AS failing_rows FROM web_events
UNION ALL SELECT 'blank_login', count(*) FILTER (WHERE user_id_ui = '') FROM web_events
UNION ALL SELECT 'untrimmed_login', count(*) FILTER (WHERE user_id_ui <> trim(user_id_ui, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) FROM web_events
UNION ALL SELECT 'lead_without_quote', count(*) FILTER (WHERE event_name = 'generate_lead' AND quote_number_after_generated IS NULL) FROM web_events
UNION ALL SELECT 'purchase_without_order', count(*) FILTER (WHERE event_name = 'purchase' AND order_id_after_generated IS NULL) FROM web_events
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM web_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events))
