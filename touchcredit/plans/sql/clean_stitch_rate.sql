-- clean_stitch_rate: DuckDB statement over the input tables, used to check the Spark query.
SELECT count(*) AS conversions, count(*) FILTER (WHERE backend_user_id IN (SELECT user_id_ui FROM web_events WHERE user_id_ui IS NOT NULL)) AS clean_conversions,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE backend_user_id IN (SELECT user_id_ui FROM web_events WHERE user_id_ui IS NOT NULL)) / count(*) END AS clean_share
FROM conv
