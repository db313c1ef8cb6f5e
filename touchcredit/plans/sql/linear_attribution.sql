-- linear_attribution: DuckDB statement over the input tables, used to check the Spark query.
SELECT conversion_key, order_id, revenue, event_timestamp, source, medium, event_name, CAST(n AS BIGINT) AS touchpoint_count, linear_revenue AS linear_attribution_revenue FROM cred
