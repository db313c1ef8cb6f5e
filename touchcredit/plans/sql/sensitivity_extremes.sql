-- sensitivity_extremes: DuckDB statement over the input tables, used to check the Spark query.
WITH ranked AS 
(SELECT *, row_number() OVER (ORDER BY model_spread DESC, source ASC NULLS LAST, medium ASC NULLS LAST) AS hi,
           row_number() OVER (ORDER BY model_spread ASC, source ASC NULLS LAST, medium ASC NULLS LAST) AS lo
 FROM comparison)
SELECT x.extreme, r.source, r.medium, r.model_spread
FROM (VALUES ('most_sensitive', 'hi'), ('most_stable', 'lo')) x(extreme, which)
LEFT JOIN ranked r ON (x.which = 'hi' AND r.hi = 1) OR (x.which = 'lo' AND r.lo = 1)
