-- channel_overlap: DuckDB statement over the input tables, used to check the Spark query.
WITH r AS (SELECT DISTINCT coalesce(nullif(user_id_ui, ''), user_pseudo_id) AS uk, source, medium FROM web_events WHERE source IS NOT NULL AND medium IS NOT NULL)
SELECT a.source AS source_a, a.medium AS medium_a, b.source AS source_b, b.medium AS medium_b, count(*) AS shared_users
FROM r a JOIN r b ON a.uk = b.uk AND (a.source < b.source OR (a.source = b.source AND a.medium < b.medium))
GROUP BY 1, 2, 3, 4
