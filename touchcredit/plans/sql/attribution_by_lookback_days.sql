-- attribution_by_lookback_days: DuckDB statement over the input tables, used to check the Spark query.
WITH w AS (SELECT *, row_number() OVER (PARTITION BY conversion_key, lookback_days ORDER BY event_timestamp ASC NULLS LAST, lead_id ASC NULLS LAST,
                   event_date ASC NULLS LAST, user_pseudo_id ASC NULLS LAST, ga_client_id ASC NULLS LAST, session_id ASC NULLS LAST, user_id_ui ASC NULLS LAST, event_name ASC NULLS LAST, source ASC NULLS LAST, medium ASC NULLS LAST, traffic_category ASC NULLS LAST, gclid ASC NULLS LAST, fbclid ASC NULLS LAST, fbc ASC NULLS LAST, fbp ASC NULLS LAST, page_uri ASC NULLS LAST, full_page_url ASC NULLS LAST, full_referrer ASC NULLS LAST, form_name ASC NULLS LAST, form_step_name ASC NULLS LAST, form_valid ASC NULLS LAST, quote_number_after_generated ASC NULLS LAST, order_id_after_generated ASC NULLS LAST, custom_event ASC NULLS LAST) AS i,
                   count(*) OVER (PARTITION BY conversion_key, lookback_days) AS n
           FROM pairs, (VALUES (7), (14), (30), (60)) lb(lookback_days) WHERE sale_at IS NOT NULL AND event_timestamp IS NOT NULL
             AND event_timestamp <= sale_at AND event_timestamp >= sale_at - lookback_days * INTERVAL 1 DAY)
SELECT lookback_days, source, medium, count(*) AS touchpoints, round(((CAST(CAST(sum((CAST(floor((CASE WHEN i = 1 THEN revenue ELSE 0.0 END) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((CASE WHEN i = 1 THEN revenue ELSE 0.0 END) - floor((CASE WHEN i = 1 THEN revenue ELSE 0.0 END) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS first_touch_revenue,
       round(((CAST(CAST(sum((CAST(floor((CASE WHEN i = n THEN revenue ELSE 0.0 END) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((CASE WHEN i = n THEN revenue ELSE 0.0 END) - floor((CASE WHEN i = n THEN revenue ELSE 0.0 END) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS last_touch_revenue,
       round(((CAST(CAST(sum((CAST(floor((round((revenue / n) * 100) / 100) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((round((revenue / n) * 100) / 100) - floor((round((revenue / n) * 100) / 100) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS linear_revenue
FROM w GROUP BY lookback_days, source, medium
