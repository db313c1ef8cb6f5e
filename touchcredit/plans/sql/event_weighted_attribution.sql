-- event_weighted_attribution: DuckDB statement over the input tables, used to check the Spark query.
WITH seen AS (SELECT DISTINCT user_pseudo_id, lower(trim(event_name, ' 	
')) AS kind FROM web_events),
weights AS (
    SELECT kind, avg(CASE WHEN user_pseudo_id IN (SELECT user_pseudo_id FROM seen WHERE kind = 'purchase') THEN 1.0 ELSE 0.0 END) AS weight
    FROM seen GROUP BY kind),
weighed AS (SELECT t.*, w.weight, sum(w.weight) OVER (PARTITION BY conversion_key) AS total
            FROM touch t JOIN weights w ON w.kind = lower(trim(t.event_name, ' 	
')))
SELECT source, medium, count(*) AS touchpoints,
       round(fsum(CASE WHEN total > 0 THEN revenue * (weight / total) ELSE revenue / n END) * 100) / 100 AS event_weighted_revenue
FROM weighed GROUP BY source, medium
