-- refresh_credits_after_changes: DuckDB statement over the input tables, used to check the Spark query.
WITH current_crm AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT o.*, 0 AS rn FROM (SELECT DISTINCT ON (lead_id) * FROM crm_outcomes) o
        WHERE o.lead_id NOT IN (SELECT lead_id FROM crm_outcome_changes)
        UNION ALL
        SELECT backend_user_id, lead_id, quote_id, order_id, created_at, sale_at, status, revenue, margin,
               call_result, sales_stage, source_system, 0 FROM (
            SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC) AS k FROM crm_outcome_changes) c
        WHERE k = 1 AND change_type <> 'delete')),
cconv AS (
    SELECT order_id AS conversion_key, *
    FROM current_crm
    WHERE status = 'won' AND revenue > 0 AND order_id IS NOT NULL
),
cpairs AS (
    SELECT c.conversion_key, c.backend_user_id, c.lead_id, c.quote_id, c.order_id, c.status, c.revenue, c.sale_at,
           e.event_timestamp, e.event_date, e.user_pseudo_id, e.ga_client_id, e.session_id, e.user_id_ui,
           e.event_name, e.source, e.medium, e.traffic_category, e.gclid, e.fbclid, e.fbc, e.fbp, e.page_uri,
           e.full_page_url, e.full_referrer, e.form_name, e.form_step_name, e.form_valid,
           e.quote_number_after_generated, e.order_id_after_generated, e.custom_event,
           CASE WHEN e.order_id_after_generated = c.order_id THEN 'order_id_match'
                WHEN e.quote_number_after_generated = c.quote_id THEN 'quote_id_match'
                ELSE 'user_id_match' END AS match_quality
    FROM cconv c
    JOIN web_events e
      ON e.order_id_after_generated = c.order_id
      OR e.quote_number_after_generated = c.quote_id
      OR e.user_id_ui = c.backend_user_id
),
ctouch AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY conversion_key
               ORDER BY event_timestamp ASC NULLS LAST, lead_id ASC NULLS LAST,
                        event_date ASC NULLS LAST, user_pseudo_id ASC NULLS LAST, ga_client_id ASC NULLS LAST,
                        session_id ASC NULLS LAST, user_id_ui ASC NULLS LAST, event_name ASC NULLS LAST,
                        source ASC NULLS LAST, medium ASC NULLS LAST, traffic_category ASC NULLS LAST,
                        gclid ASC NULLS LAST, fbclid ASC NULLS LAST, fbc ASC NULLS LAST, fbp ASC NULLS LAST,
                        page_uri ASC NULLS LAST, full_page_url ASC NULLS LAST, full_referrer ASC NULLS LAST,
                        form_name ASC NULLS LAST, form_step_name ASC NULLS LAST, form_valid ASC NULLS LAST,
                        quote_number_after_generated ASC NULLS LAST, order_id_after_generated ASC NULLS LAST,
                        custom_event ASC NULLS LAST) AS i,
           count(*) OVER (PARTITION BY conversion_key) AS n
    FROM cpairs
    WHERE event_timestamp IS NOT NULL
),
ccred AS (
    SELECT *,
           CASE WHEN i = 1 THEN revenue ELSE 0.0 END AS first_touch_revenue,
           CASE WHEN i = n THEN revenue ELSE 0.0 END AS last_touch_revenue,
           round((revenue / n) * 100) / 100 AS linear_revenue,
           CASE WHEN n = 1 THEN revenue
                WHEN n = 2 THEN revenue * 0.5
                WHEN i = 1 OR i = n THEN revenue * 0.4
                ELSE (revenue * 0.2) / (n - 2) END AS position_based_revenue,
           round((CAST(i AS DOUBLE) / (n * (n + 1) / 2)) * 10000) / 10000 AS decay_weight,
           round((revenue * (CAST(i AS DOUBLE) / (n * (n + 1) / 2))) * 100) / 100 AS time_decay_revenue
    FROM ctouch
)
SELECT conversion_key, lead_id, event_timestamp, source, medium, event_name, CAST(i AS BIGINT) AS touchpoint_position,
       CAST(n AS BIGINT) AS total_touchpoints, first_touch_revenue, last_touch_revenue, linear_revenue,
       position_based_revenue, time_decay_revenue FROM ccred
