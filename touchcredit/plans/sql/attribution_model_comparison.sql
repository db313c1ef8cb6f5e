-- attribution_model_comparison: DuckDB statement over the input tables, used to check the Spark query.
SELECT * FROM comparison
