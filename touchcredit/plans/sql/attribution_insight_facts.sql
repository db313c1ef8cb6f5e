-- attribution_insight_facts: DuckDB statement over the input tables, used to check the Spark query.
WITH ranked AS 
(SELECT *, row_number() OVER (ORDER BY model_spread DESC, source ASC NULLS LAST, medium ASC NULLS LAST) AS hi,
           row_number() OVER (ORDER BY model_spread ASC, source ASC NULLS LAST, medium ASC NULLS LAST) AS lo
 FROM comparison)
SELECT t.backend_conversions, t.backend_revenue, h.source AS sensitive_source, h.medium AS sensitive_medium, h.model_spread AS sensitive_spread, h.first_touch_revenue AS sensitive_first_touch_revenue, h.last_touch_revenue AS sensitive_last_touch_revenue, round((h.last_touch_revenue - h.first_touch_revenue) * 100) / 100 AS sensitive_first_to_last_delta, CASE WHEN h.source IS NULL AND h.medium IS NULL AND h.model_spread IS NULL THEN NULL ELSE CASE WHEN h.last_touch_revenue > h.first_touch_revenue THEN 'stronger later in journey' WHEN h.first_touch_revenue > h.last_touch_revenue THEN 'stronger earlier in journey' ELSE 'balanced between first and last touch' END END AS sensitive_journey_direction, l.source AS stable_source, l.medium AS stable_medium, l.model_spread AS stable_spread, l.first_touch_revenue AS stable_first_touch_revenue, l.last_touch_revenue AS stable_last_touch_revenue, round((l.last_touch_revenue - l.first_touch_revenue) * 100) / 100 AS stable_first_to_last_delta, CASE WHEN l.source IS NULL AND l.medium IS NULL AND l.model_spread IS NULL THEN NULL ELSE CASE WHEN l.last_touch_revenue > l.first_touch_revenue THEN 'stronger later in journey' WHEN l.first_touch_revenue > l.last_touch_revenue THEN 'stronger earlier in journey' ELSE 'balanced between first and last touch' END END AS stable_journey_direction
FROM (SELECT count(*) AS backend_conversions, coalesce(round(((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100, 0.0) AS backend_revenue FROM conv) t
LEFT JOIN (SELECT * FROM ranked WHERE hi = 1) h ON TRUE
LEFT JOIN (SELECT * FROM ranked WHERE lo = 1) l ON TRUE
