-- lead_source_conversion: DuckDB statement over the input tables, used to check the Spark query.
WITH l AS (SELECT DISTINCT source, medium, quote_number_after_generated AS q FROM web_events
           WHERE event_name = 'generate_lead' AND quote_number_after_generated IS NOT NULL),
w AS (SELECT quote_id AS q, max(revenue) AS r FROM conv GROUP BY 1)
SELECT source, medium, count(*) AS leads, count(w.r) AS won_leads, coalesce(round(((CAST(CAST(sum((CAST(floor((w.r) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((w.r) - floor((w.r) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100, 0.0) AS won_revenue
FROM l LEFT JOIN w USING (q) GROUP BY source, medium
