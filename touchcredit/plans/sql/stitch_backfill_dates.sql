-- stitch_backfill_dates: DuckDB statement over the input tables, used to check the Spark query.
SELECT e.event_date, coalesce(nullif(e.user_id_ui, ''), e.user_pseudo_id) AS stitched_user_key,
       e.event_timestamp, e.source, e.medium, e.event_name, e.gclid, e.fbclid,
       e.quote_number_after_generated AS quote_id, e.order_id_after_generated AS order_id,
       o.status AS backend_status, o.revenue,
       CASE WHEN e.user_id_ui = o.backend_user_id THEN 'user_id_match'
            WHEN e.order_id_after_generated = o.order_id THEN 'order_id_match'
            WHEN e.quote_number_after_generated = o.quote_id THEN 'quote_id_match'
            ELSE 'no_backend_match' END AS match_quality
FROM web_events e
LEFT JOIN crm_outcomes o
  ON e.user_id_ui = o.backend_user_id OR e.order_id_after_generated = o.order_id OR e.quote_number_after_generated = o.quote_id
WHERE e.event_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-07'
