-- join_fanout_keys: DuckDB statement over the input tables, used to check the Spark query.
SELECT s.stitched_user_key, coalesce(e.events, 0) AS events, s.stitched_rows, s.stitched_rows - coalesce(e.events, 0) AS fanout
FROM (SELECT stitched_user_key, count(*) AS stitched_rows FROM stitched GROUP BY 1) s
LEFT JOIN (SELECT coalesce(nullif(user_id_ui, ''), user_pseudo_id) AS k, count(*) AS events FROM web_events GROUP BY 1) e
  ON e.k = s.stitched_user_key
ORDER BY s.stitched_rows DESC, s.stitched_user_key ASC NULLS LAST LIMIT 20
