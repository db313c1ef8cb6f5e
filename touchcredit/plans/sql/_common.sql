-- Exact sums: each double becomes a whole number of 2^-62 units, summed as HUGEINT
-- and converted back through text, which parses to the correctly rounded double.
-- Shared definitions for the DuckDB statements of each attribution query.
-- Written in the plain, literal form (one OR-join, one window per key) so
-- that they check the Spark plans independently.
conv AS (
    SELECT order_id AS conversion_key, *
    FROM crm_outcomes
    WHERE status = 'won' AND revenue > 0 AND order_id IS NOT NULL
),
pairs AS (
    SELECT c.conversion_key, c.backend_user_id, c.lead_id, c.quote_id, c.order_id, c.status, c.revenue, c.sale_at,
           e.event_timestamp, e.event_date, e.user_pseudo_id, e.ga_client_id, e.session_id, e.user_id_ui,
           e.event_name, e.source, e.medium, e.traffic_category, e.gclid, e.fbclid, e.fbc, e.fbp, e.page_uri,
           e.full_page_url, e.full_referrer, e.form_name, e.form_step_name, e.form_valid,
           e.quote_number_after_generated, e.order_id_after_generated, e.custom_event,
           CASE WHEN e.order_id_after_generated = c.order_id THEN 'order_id_match'
                WHEN e.quote_number_after_generated = c.quote_id THEN 'quote_id_match'
                ELSE 'user_id_match' END AS match_quality
    FROM conv c
    JOIN web_events e
      ON e.order_id_after_generated = c.order_id
      OR e.quote_number_after_generated = c.quote_id
      OR e.user_id_ui = c.backend_user_id
),
touch AS (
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
    FROM pairs
    WHERE event_timestamp IS NOT NULL
),
cred AS (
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
    FROM touch
),
stitched AS (
    SELECT coalesce(nullif(e.user_id_ui, ''), e.user_pseudo_id) AS stitched_user_key,
           e.event_timestamp, e.source, e.medium, e.event_name, e.gclid, e.fbclid,
           e.quote_number_after_generated AS quote_id, e.order_id_after_generated AS order_id,
           o.status AS backend_status, o.revenue,
           CASE WHEN e.user_id_ui = o.backend_user_id THEN 'user_id_match'
                WHEN e.order_id_after_generated = o.order_id THEN 'order_id_match'
                WHEN e.quote_number_after_generated = o.quote_id THEN 'quote_id_match'
                ELSE 'no_backend_match' END AS match_quality
    FROM web_events e
    LEFT JOIN crm_outcomes o
      ON e.user_id_ui = o.backend_user_id
      OR e.order_id_after_generated = o.order_id
      OR e.quote_number_after_generated = o.quote_id
),
comparison_sums AS (
    SELECT source, medium,
           (CAST(CAST(sum((CAST(floor((first_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((first_touch_revenue) - floor((first_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS f,
           (CAST(CAST(sum((CAST(floor((last_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((last_touch_revenue) - floor((last_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS la,
           (CAST(CAST(sum((CAST(floor((linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((linear_revenue) - floor((linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS li,
           (CAST(CAST(sum((CAST(floor((position_based_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((position_based_revenue) - floor((position_based_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS p,
           (CAST(CAST(sum((CAST(floor((time_decay_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((time_decay_revenue) - floor((time_decay_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS d
    FROM cred
    GROUP BY source, medium
),
comparison AS (
    SELECT source, medium,
           round(f * 100) / 100 AS first_touch_revenue,
           round(la * 100) / 100 AS last_touch_revenue,
           round(li * 100) / 100 AS linear_revenue,
           round(p * 100) / 100 AS position_based_revenue,
           round(d * 100) / 100 AS time_decay_revenue,
           round(greatest(f, la, li, p, d) * 100) / 100 AS max_model_revenue,
           round(least(f, la, li, p, d) * 100) / 100 AS min_model_revenue,
           round((greatest(f, la, li, p, d) - least(f, la, li, p, d)) * 100) / 100 AS model_spread,
           CASE WHEN f > la AND f > d THEN 'Discovery / demand generation'
                WHEN la > f AND d >= li THEN 'Conversion capture / late-stage intent'
                WHEN li >= f * 0.8 AND li >= la * 0.8 THEN 'Consistent journey participant / assist channel'
                ELSE 'Mixed or unclear role' END AS likely_channel_role
    FROM comparison_sums
)
