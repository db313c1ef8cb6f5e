-- first_last_touch_attribution: DuckDB statement over the input tables, used to check the Spark query.
SELECT conversion_key, order_id, revenue, event_timestamp, source, medium, event_name, first_touch_revenue, last_touch_revenue FROM cred
