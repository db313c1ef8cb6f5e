-- deduplicated_touch_linear: DuckDB statement over the input tables, used to check the Spark query.
WITH t AS (SELECT *, lag(source) OVER w AS ps, lag(medium) OVER w AS pm, lag(i) OVER w AS pi FROM touch
           WINDOW w AS (PARTITION BY conversion_key ORDER BY i)),
k AS (SELECT * FROM t WHERE pi IS NULL OR NOT (source IS NOT DISTINCT FROM ps AND medium IS NOT DISTINCT FROM pm)),
m AS (SELECT conversion_key, count(*) AS m FROM k GROUP BY 1)
SELECT source, medium, count(*) AS kept_touches, round(((CAST(CAST(sum((CAST(floor((round(100 * revenue / m) / 100) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((round(100 * revenue / m) / 100) - floor((round(100 * revenue / m) / 100) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS dedup_linear_revenue
FROM k JOIN m USING (conversion_key) GROUP BY source, medium
