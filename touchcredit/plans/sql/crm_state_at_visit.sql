-- crm_state_at_visit: DuckDB statement over the input tables, used to check the Spark query.
WITH history AS ({outcome_history}),
lead_versions AS (SELECT *, coalesce(valid_from, greatest(sale_at, created_at)) AS since FROM history),
numbered AS (SELECT row_number() OVER () AS n, * FROM web_events)
SELECT e.event_timestamp, e.user_pseudo_id, e.event_name, e.source, e.medium,
       v.lead_id, v.valid_from, v.status, v.sales_stage, v.revenue
FROM numbered e
LEFT JOIN lead_versions v
  ON e.event_timestamp >= v.since AND (v.valid_to IS NULL OR e.event_timestamp < v.valid_to)
 AND (v.backend_user_id = e.user_id_ui OR v.order_id = e.order_id_after_generated OR v.quote_id = e.quote_number_after_generated)
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY v.created_at DESC NULLS LAST, v.lead_id DESC) = 1
