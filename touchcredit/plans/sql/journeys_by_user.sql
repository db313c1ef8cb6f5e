-- journeys_by_user: DuckDB statement over the input tables, used to check the Spark query.
SELECT stitched_user_key, max(revenue) AS conversion_revenue, max(order_id) AS order_id,
       min(event_timestamp) AS first_touch_time, max(event_timestamp) AS last_touch_time, count(*) AS touchpoint_count,
       string_agg(source || ' / ' || medium || ' / ' || event_name, ' > ' ORDER BY event_timestamp ASC NULLS LAST, stitched_user_key ASC NULLS LAST, source ASC NULLS LAST, medium ASC NULLS LAST, event_name ASC NULLS LAST, gclid ASC NULLS LAST, fbclid ASC NULLS LAST, quote_id ASC NULLS LAST, order_id ASC NULLS LAST, backend_status ASC NULLS LAST, revenue ASC NULLS LAST, match_quality ASC NULLS LAST) AS journey_path
FROM stitched WHERE backend_status = 'won' AND revenue > 0 GROUP BY stitched_user_key
