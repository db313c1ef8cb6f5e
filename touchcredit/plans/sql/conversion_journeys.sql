-- conversion_journeys: DuckDB statement over the input tables, used to check the Spark query.
SELECT k.conversion_key, k.backend_user_id, k.quote_id, k.order_id, k.conversion_revenue,
       coalesce(p.touchpoint_count, 0) AS touchpoint_count, p.first_touch_time, p.last_touch_time, p.journey_path
FROM (SELECT conversion_key, max(backend_user_id) AS backend_user_id, max(quote_id) AS quote_id,
             max(order_id) AS order_id, max(revenue) AS conversion_revenue FROM conv GROUP BY conversion_key) k
LEFT JOIN (
  SELECT conversion_key, count(event_timestamp) AS touchpoint_count,
         min(event_timestamp) AS first_touch_time, max(event_timestamp) AS last_touch_time,
         string_agg(source || ' / ' || medium || ' / ' || event_name, ' > '
           ORDER BY event_timestamp ASC NULLS LAST, lead_id ASC NULLS LAST, event_date ASC NULLS LAST,
           user_pseudo_id ASC NULLS LAST, ga_client_id ASC NULLS LAST, session_id ASC NULLS LAST,
           user_id_ui ASC NULLS LAST, event_name ASC NULLS LAST, source ASC NULLS LAST, medium ASC NULLS LAST,
           traffic_category ASC NULLS LAST, gclid ASC NULLS LAST, fbclid ASC NULLS LAST, fbc ASC NULLS LAST,
           fbp ASC NULLS LAST, page_uri ASC NULLS LAST, full_page_url ASC NULLS LAST, full_referrer ASC NULLS LAST,
           form_name ASC NULLS LAST, form_step_name ASC NULLS LAST, form_valid ASC NULLS LAST,
           quote_number_after_generated ASC NULLS LAST, order_id_after_generated ASC NULLS LAST,
           custom_event ASC NULLS LAST) AS journey_path
  FROM pairs GROUP BY conversion_key) p ON p.conversion_key = k.conversion_key
