-- join_quality_audit: DuckDB statement over the input tables, used to check the Spark query.
SELECT coalesce(order_id, quote_id, stitched_user_key) AS outcome_key, backend_status, revenue, count(*) AS row_count
FROM stitched WHERE match_quality <> 'no_backend_match'
GROUP BY 1, 2, 3 HAVING count(*) > 1
ORDER BY row_count DESC, outcome_key ASC NULLS LAST, backend_status ASC NULLS LAST, revenue ASC NULLS LAST LIMIT 25
