-- table_row_counts: DuckDB statement over the input tables, used to check the Spark query.
SELECT 'web_events' AS table_name, count(*) AS rows FROM web_events
UNION ALL SELECT 'crm_outcomes', count(*) FROM crm_outcomes
UNION ALL SELECT 'stitched_events', count(*) FROM stitched
