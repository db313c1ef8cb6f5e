-- path_frequency: DuckDB statement over the input tables, used to check the Spark query.
WITH p AS (SELECT conversion_key, string_agg(coalesce(source, '(null)') || ' / ' || coalesce(medium, '(null)'), ' > ' ORDER BY i) AS path
           FROM touch GROUP BY 1),
r AS (SELECT conversion_key, max(revenue) AS r FROM conv GROUP BY 1)
SELECT path, count(*) AS conversions, round(((CAST(CAST(sum((CAST(floor((r) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((r) - floor((r) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS revenue FROM p JOIN r USING (conversion_key) GROUP BY path
