-- channel_revenue_by_model: DuckDB statement over the input tables, used to check the Spark query.
SELECT 'first_touch' AS model, source, medium, round((f) * 100) / 100 AS revenue FROM comparison_sums
UNION ALL SELECT 'last_touch', source, medium, round((la) * 100) / 100 FROM comparison_sums
UNION ALL SELECT 'linear', source, medium, round((li) * 100) / 100 FROM comparison_sums
UNION ALL SELECT 'position_based', source, medium, round((p) * 100) / 100 FROM comparison_sums
UNION ALL SELECT 'time_decay', source, medium, round((d) * 100) / 100 FROM comparison_sums
