-- funnel_by_first_channel: DuckDB statement over the input tables, used to check the Spark query.
WITH ev AS (SELECT * FROM web_events WHERE event_timestamp IS NOT NULL),
f AS (SELECT user_pseudo_id, source, medium, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp ASC NULLS LAST, event_date ASC NULLS LAST, user_pseudo_id ASC NULLS LAST, ga_client_id ASC NULLS LAST, session_id ASC NULLS LAST, user_id_ui ASC NULLS LAST, event_name ASC NULLS LAST, source ASC NULLS LAST, medium ASC NULLS LAST, traffic_category ASC NULLS LAST, gclid ASC NULLS LAST, fbclid ASC NULLS LAST, fbc ASC NULLS LAST, fbp ASC NULLS LAST, page_uri ASC NULLS LAST, full_page_url ASC NULLS LAST, full_referrer ASC NULLS LAST, form_name ASC NULLS LAST, form_step_name ASC NULLS LAST, form_valid ASC NULLS LAST, quote_number_after_generated ASC NULLS LAST, order_id_after_generated ASC NULLS LAST, custom_event ASC NULLS LAST) AS k FROM ev),
fl AS (SELECT user_pseudo_id, bool_or(event_name = 'generate_lead') AS led, bool_or(event_name = 'purchase') AS bought FROM ev GROUP BY 1)
SELECT source, medium, count(*) AS browsers, count(*) FILTER (WHERE led) AS lead_browsers,
       count(*) FILTER (WHERE bought) AS purchase_browsers,
       count(*) FILTER (WHERE led) / count(*) AS lead_rate, count(*) FILTER (WHERE bought) / count(*) AS purchase_rate
FROM f JOIN fl USING (user_pseudo_id) WHERE k = 1 GROUP BY source, medium
