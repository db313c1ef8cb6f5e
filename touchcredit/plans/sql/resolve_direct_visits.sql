-- resolve_direct_visits: DuckDB statement over the input tables, used to check the Spark query.
WITH sessions AS ({sessionize_events}),
known AS (SELECT *, landing_source IS NOT NULL AND landing_source NOT IN ('(direct)', '(not set)') AS is_known FROM sessions),
found AS (
    SELECT s.*, (SELECT max_by({'s': k.landing_source, 'm': k.landing_medium}, k.session_start) FROM known k
                 WHERE k.user_pseudo_id = s.user_pseudo_id AND k.is_known AND k.session_start < s.session_start) AS earlier
    FROM known s)
SELECT user_pseudo_id, session_start, landing_source, landing_medium,
       CASE WHEN NOT is_known AND earlier IS NOT NULL THEN earlier.s ELSE landing_source END AS resolved_source,
       CASE WHEN NOT is_known AND earlier IS NOT NULL THEN earlier.m ELSE landing_medium END AS resolved_medium,
       NOT is_known AND earlier IS NOT NULL AS inherited
FROM found
