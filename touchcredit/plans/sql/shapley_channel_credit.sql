-- shapley_channel_credit: DuckDB statement over the input tables, used to check the Spark query.
WITH ch AS (SELECT DISTINCT conversion_key, source, medium FROM touch),
sz AS (SELECT conversion_key, count(*) AS c FROM ch GROUP BY 1),
r AS (SELECT conversion_key, max(revenue) AS r FROM conv GROUP BY 1)
SELECT source, medium, count(*) AS conversions, round(((CAST(CAST(sum((CAST(floor((r / c) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((r / c) - floor((r / c) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS shapley_revenue
FROM ch JOIN sz USING (conversion_key) JOIN r USING (conversion_key) GROUP BY source, medium
