-- outcome_history: DuckDB statement over the input tables, used to check the Spark query.
WITH versions AS (
    SELECT lead_id, NULL::TIMESTAMP AS valid_from, 'snapshot' AS change_type, backend_user_id, quote_id, order_id,
           created_at, sale_at, status, revenue, margin, call_result, sales_stage, source_system
    FROM (SELECT DISTINCT ON (lead_id) * FROM crm_outcomes)
    UNION ALL
    SELECT lead_id, changed_at, change_type, backend_user_id, quote_id, order_id,
           created_at, sale_at, status, revenue, margin, call_result, sales_stage, source_system
    FROM (SELECT DISTINCT ON (lead_id, changed_at) * FROM crm_outcome_changes)),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY lead_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
SELECT lead_id, valid_from, valid_to, backend_user_id, quote_id, order_id, created_at, sale_at, status, revenue, margin,
       call_result, sales_stage, source_system
FROM ended WHERE change_type <> 'delete'
