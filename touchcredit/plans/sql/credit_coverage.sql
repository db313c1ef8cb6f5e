-- credit_coverage: DuckDB statement over the input tables, used to check the Spark query.
SELECT m.model, count(*) AS touchpoint_rows, count(DISTINCT conversion_key) AS conversions
FROM cred, (VALUES ('first_touch'), ('last_touch'), ('linear'), ('position_based'), ('time_decay')) m(model)
GROUP BY m.model
