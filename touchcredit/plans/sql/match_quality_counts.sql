-- match_quality_counts: DuckDB statement over the input tables, used to check the Spark query.
SELECT match_quality, count(*) AS row_count FROM stitched GROUP BY match_quality
