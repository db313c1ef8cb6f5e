-- channel_transitions: DuckDB statement over the input tables, used to check the Spark query.
WITH ev AS (SELECT *, coalesce(source, '(null)') || ' / ' || coalesce(medium, '(null)') AS state
            FROM web_events WHERE event_timestamp IS NOT NULL),
seq AS (SELECT user_pseudo_id, state, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp ASC NULLS LAST, event_date ASC NULLS LAST, user_pseudo_id ASC NULLS LAST, ga_client_id ASC NULLS LAST, session_id ASC NULLS LAST, user_id_ui ASC NULLS LAST, event_name ASC NULLS LAST, source ASC NULLS LAST, medium ASC NULLS LAST, traffic_category ASC NULLS LAST, gclid ASC NULLS LAST, fbclid ASC NULLS LAST, fbc ASC NULLS LAST, fbp ASC NULLS LAST, page_uri ASC NULLS LAST, full_page_url ASC NULLS LAST, full_referrer ASC NULLS LAST, form_name ASC NULLS LAST, form_step_name ASC NULLS LAST, form_valid ASC NULLS LAST, quote_number_after_generated ASC NULLS LAST, order_id_after_generated ASC NULLS LAST, custom_event ASC NULLS LAST) AS k FROM ev),
b AS (SELECT user_pseudo_id, max(k) AS last_k FROM seq GROUP BY 1),
bought AS (SELECT user_pseudo_id, bool_or(event_name = 'purchase') AS p FROM ev GROUP BY 1),
steps AS (
  SELECT user_pseudo_id, 0 AS k, '(start)' AS state FROM b
  UNION ALL SELECT user_pseudo_id, k, state FROM seq
  UNION ALL SELECT b.user_pseudo_id, b.last_k + 1, CASE WHEN p THEN '(conversion)' ELSE '(exit)' END
            FROM b JOIN bought USING (user_pseudo_id))
SELECT a.state AS from_state, c.state AS to_state, count(*) AS transitions
FROM steps a JOIN steps c ON a.user_pseudo_id = c.user_pseudo_id AND c.k = a.k + 1
GROUP BY 1, 2
