-- stream_hourly_channel_events: DuckDB statement over the input tables, used to check the Spark query.
SELECT date_trunc('hour', event_timestamp) AS window_start, source, medium, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS browsers
FROM web_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3
