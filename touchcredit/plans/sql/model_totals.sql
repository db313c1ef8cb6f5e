-- model_totals: DuckDB statement over the input tables, used to check the Spark query.
SELECT 'first_touch' AS model, round(((CAST(CAST(sum((CAST(floor((first_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((first_touch_revenue) - floor((first_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS total_revenue FROM comparison
UNION ALL SELECT 'last_touch', round(((CAST(CAST(sum((CAST(floor((last_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((last_touch_revenue) - floor((last_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 FROM comparison
UNION ALL SELECT 'linear', round(((CAST(CAST(sum((CAST(floor((linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((linear_revenue) - floor((linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 FROM comparison
UNION ALL SELECT 'position_based', round(((CAST(CAST(sum((CAST(floor((position_based_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((position_based_revenue) - floor((position_based_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 FROM comparison
UNION ALL SELECT 'time_decay', round(((CAST(CAST(sum((CAST(floor((time_decay_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((time_decay_revenue) - floor((time_decay_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 FROM comparison
