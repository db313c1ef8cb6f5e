-- top_revenue_journeys: the ten highest-revenue rows of conversion_journeys.
SELECT conversion_key, conversion_revenue, touchpoint_count, first_touch_time, last_touch_time, journey_path
FROM ({conversion_journeys}) j
ORDER BY conversion_revenue DESC NULLS LAST, conversion_key ASC NULLS LAST LIMIT 10
