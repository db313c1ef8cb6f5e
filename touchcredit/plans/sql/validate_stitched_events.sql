-- validate_stitched_events: DuckDB statement over the input tables, used to check the Spark query.
SELECT event_name, match_quality, count(*) AS row_count FROM stitched GROUP BY event_name, match_quality
