-- position_based_attribution: DuckDB statement over the input tables, used to check the Spark query.
SELECT conversion_key, order_id, revenue, event_timestamp, source, medium, event_name, CAST(i AS BIGINT) AS touchpoint_position, CAST(n AS BIGINT) AS total_touchpoints, position_based_revenue FROM cred
