-- ingest_crm_outcomes: DuckDB statement over the input tables, used to check the Spark query.
SELECT 'repeated_row' AS rule, (SELECT count(*) FROM crm_outcomes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_outcomes)) AS failing_rows
UNION ALL SELECT 'won_without_order', count(*) FILTER (WHERE status = 'won' AND order_id IS NULL) FROM crm_outcomes
UNION ALL SELECT 'won_without_revenue', count(*) FILTER (WHERE status = 'won' AND (revenue IS NULL OR revenue <= 0)) FROM crm_outcomes
UNION ALL SELECT 'order_not_won', count(*) FILTER (WHERE order_id IS NOT NULL AND (status IS NULL OR status <> 'won')) FROM crm_outcomes
UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('won', 'lost', 'nurture', 'open')) FROM crm_outcomes
UNION ALL SELECT 'shared_order', count(*) FILTER (WHERE order_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM crm_outcomes o2 WHERE o2.order_id = crm_outcomes.order_id AND o2.lead_id IS DISTINCT FROM crm_outcomes.lead_id)) FROM crm_outcomes
