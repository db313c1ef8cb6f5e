-- sessionize_events: DuckDB statement over the input tables, used to check the Spark query.
WITH ev AS (SELECT user_pseudo_id, event_timestamp, source, medium FROM web_events WHERE event_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM g),
l AS (SELECT user_pseudo_id, sess, source, medium,
             row_number() OVER (PARTITION BY user_pseudo_id, sess
                                ORDER BY event_timestamp, source ASC NULLS LAST, medium ASC NULLS LAST) AS k FROM n)
SELECT n.user_pseudo_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       any_value(l.source) AS landing_source, any_value(l.medium) AS landing_medium
FROM n JOIN l ON l.user_pseudo_id = n.user_pseudo_id AND l.sess = n.sess AND l.k = 1
GROUP BY n.user_pseudo_id, n.sess
