-- channel_report: DuckDB statement over the input tables, used to check the Spark query.
SELECT source, medium, source || ' / ' || medium AS channel_label, likely_channel_role,
       CASE WHEN first_touch_revenue < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(first_touch_revenue)) AS first_text, CASE WHEN last_touch_revenue < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(last_touch_revenue)) AS last_text,
       CASE WHEN linear_revenue < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(linear_revenue)) AS linear_text, CASE WHEN position_based_revenue < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(position_based_revenue)) AS position_text,
       CASE WHEN time_decay_revenue < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(time_decay_revenue)) AS decay_text, CASE WHEN model_spread < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(model_spread)) AS spread_text,
       round((last_touch_revenue - first_touch_revenue) * 100) / 100 AS first_to_last_delta,
       CASE WHEN comparison.last_touch_revenue > comparison.first_touch_revenue THEN 'stronger later in journey' WHEN comparison.first_touch_revenue > comparison.last_touch_revenue THEN 'stronger earlier in journey' ELSE 'balanced between first and last touch' END AS journey_direction,
       model_spread > 5000 AS model_sensitive
FROM comparison
