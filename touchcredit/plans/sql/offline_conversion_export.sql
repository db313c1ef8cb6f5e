-- offline_conversion_export: DuckDB statement over the input tables, used to check the Spark query.
WITH led AS (
    SELECT p.order_id, e.event_timestamp, e.gclid
    FROM (SELECT DISTINCT order_id, sale_at, user_pseudo_id FROM pairs WHERE sale_at IS NOT NULL) p
    JOIN web_events e ON e.user_pseudo_id = p.user_pseudo_id
     AND e.event_timestamp BETWEEN p.sale_at - INTERVAL 90 DAY AND p.sale_at
    WHERE e.gclid <> '' AND e.gclid IN (SELECT gclid FROM search_ad_clicks WHERE gclid IS NOT NULL)),
latest AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC, gclid DESC) AS k
           FROM (SELECT order_id, event_timestamp, min(gclid) AS gclid FROM led GROUP BY 1, 2)),
sold AS (SELECT order_id, max(sale_at) AS conversion_time, max(revenue) AS conversion_value FROM conv WHERE sale_at IS NOT NULL GROUP BY 1)
SELECT order_id, gclid, event_timestamp AS click_time, conversion_time, conversion_value
FROM latest JOIN sold USING (order_id) WHERE k = 1
