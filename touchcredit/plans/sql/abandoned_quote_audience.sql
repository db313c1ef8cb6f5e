-- abandoned_quote_audience: DuckDB statement over the input tables, used to check the Spark query.
WITH crm AS ({apply_outcome_changes}),
sold AS (SELECT quote_id FROM crm WHERE order_id IS NOT NULL AND quote_id IS NOT NULL),
cookie AS (SELECT DISTINCT user_pseudo_id, fbp FROM web_events WHERE trim(fbp, E' \t\n\x0b\f\r') <> ''),
quoted AS (SELECT user_pseudo_id, event_timestamp, quote_number_after_generated AS q FROM web_events
           WHERE event_name = 'generate_lead' AND quote_number_after_generated IS NOT NULL
             AND event_timestamp >= (SELECT max(event_timestamp) FROM web_events) - INTERVAL 14 DAY)
SELECT fbp, q AS quote_id, event_timestamp AS quoted_at
FROM (SELECT fbp, q, event_timestamp, row_number() OVER (PARTITION BY fbp ORDER BY event_timestamp DESC, q DESC) AS k
      FROM cookie JOIN quoted USING (user_pseudo_id))
WHERE k = 1 AND fbp NOT IN (
    SELECT c.fbp FROM cookie c JOIN web_events e USING (user_pseudo_id) WHERE e.quote_number_after_generated IN (SELECT quote_id FROM sold))
