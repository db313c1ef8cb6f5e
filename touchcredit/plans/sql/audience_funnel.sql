-- audience_funnel: DuckDB statement over the input tables, used to check the Spark query.
WITH u AS (SELECT coalesce(nullif(user_id_ui, ''), user_pseudo_id) AS uk, bool_or(event_name = 'generate_lead') AS led, bool_or(event_name = 'purchase') AS bought
           FROM web_events GROUP BY 1),
r AS (SELECT DISTINCT coalesce(nullif(user_id_ui, ''), user_pseudo_id) AS uk, source, medium FROM web_events)
SELECT source, medium, count(*) AS users, count(*) / (SELECT count(*) FROM u) AS user_share,
       count(*) FILTER (WHERE led) AS lead_users, count(*) FILTER (WHERE bought) AS sale_users
FROM r JOIN u USING (uk) GROUP BY source, medium
