-- heavy_browsers: DuckDB statement over the input tables, used to check the Spark query.
SELECT user_pseudo_id, count(*) AS events, count(DISTINCT session_id) AS sessions, min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen, count(*) / (SELECT count(*) FROM web_events) AS event_share
FROM web_events GROUP BY 1 ORDER BY events DESC, user_pseudo_id ASC NULLS LAST LIMIT 10
