-- apply_outcome_changes: DuckDB statement over the input tables, used to check the Spark query.
WITH current_crm AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT o.*, 0 AS rn FROM (SELECT DISTINCT ON (lead_id) * FROM crm_outcomes) o
        WHERE o.lead_id NOT IN (SELECT lead_id FROM crm_outcome_changes)
        UNION ALL
        SELECT backend_user_id, lead_id, quote_id, order_id, created_at, sale_at, status, revenue, margin,
               call_result, sales_stage, source_system, 0 FROM (
            SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC) AS k FROM crm_outcome_changes) c
        WHERE k = 1 AND change_type <> 'delete'))
SELECT backend_user_id, lead_id, quote_id, order_id, created_at, sale_at, status, revenue, margin, call_result, sales_stage, source_system FROM current_crm
