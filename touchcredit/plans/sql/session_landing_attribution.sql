-- session_landing_attribution: DuckDB statement over the input tables, used to check the Spark query.
WITH ev AS (SELECT user_pseudo_id, event_timestamp, source, medium FROM web_events WHERE event_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM g),
l AS (SELECT user_pseudo_id, sess, source AS landing_source, medium AS landing_medium,
             row_number() OVER (PARTITION BY user_pseudo_id, sess
                                ORDER BY event_timestamp, source ASC NULLS LAST, medium ASC NULLS LAST) AS k FROM n),
inst AS (SELECT DISTINCT user_pseudo_id, event_timestamp, sess FROM n),
ks AS (SELECT t.conversion_key, i.user_pseudo_id, i.sess, max(CASE WHEN t.i = t.n THEN 1 ELSE 0 END) AS is_last
       FROM touch t JOIN inst i ON i.user_pseudo_id = t.user_pseudo_id AND i.event_timestamp = t.event_timestamp
       GROUP BY 1, 2, 3),
kc AS (SELECT conversion_key, count(*) AS kk FROM ks GROUP BY 1),
r AS (SELECT conversion_key, max(revenue) AS r FROM conv GROUP BY 1),
c AS (SELECT l.landing_source, l.landing_medium, round((r.r / kc.kk) * 100) / 100 AS lin,
             CASE WHEN ks.is_last = 1 THEN r.r ELSE 0.0 END AS last
      FROM ks JOIN kc USING (conversion_key) JOIN r USING (conversion_key)
      JOIN l ON l.user_pseudo_id = ks.user_pseudo_id AND l.sess = ks.sess AND l.k = 1)
SELECT landing_source, landing_medium, count(*) AS sessions,
       round((CAST(CAST(sum((CAST(floor((lin) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((lin) - floor((lin) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) * 100) / 100 AS linear_revenue,
       round((CAST(CAST(sum((CAST(floor((last) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((last) - floor((last) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) * 100) / 100 AS last_touch_revenue
FROM c GROUP BY 1, 2
