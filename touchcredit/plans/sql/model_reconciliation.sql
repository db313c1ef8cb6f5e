-- model_reconciliation: DuckDB statement over the input tables, used to check the Spark query.
WITH tot AS (SELECT (CAST(CAST(sum((CAST(floor((first_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((first_touch_revenue) - floor((first_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS first_touch,
                    (CAST(CAST(sum((CAST(floor((last_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((last_touch_revenue) - floor((last_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS last_touch,
                    (CAST(CAST(sum((CAST(floor((linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((linear_revenue) - floor((linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS linear,
                    (CAST(CAST(sum((CAST(floor((position_based_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((position_based_revenue) - floor((position_based_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS position_based,
                    (CAST(CAST(sum((CAST(floor((time_decay_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((time_decay_revenue) - floor((time_decay_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0) AS time_decay FROM cred),
     un AS (SELECT coalesce((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0), 0.0) AS u FROM conv
            WHERE conversion_key NOT IN (SELECT conversion_key FROM touch)),
     be AS (SELECT coalesce((CAST(CAST(sum((CAST(floor((revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue) - floor((revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0), 0.0) AS b FROM conv),
     m AS (SELECT 'first_touch' AS model, first_touch AS c FROM tot UNION ALL SELECT 'last_touch', last_touch FROM tot
           UNION ALL SELECT 'linear', linear FROM tot UNION ALL SELECT 'position_based', position_based FROM tot
           UNION ALL SELECT 'time_decay', time_decay FROM tot)
SELECT model, round(CAST(coalesce(c, 0) AS DOUBLE) * 100) / 100 AS credited, round(CAST(u AS DOUBLE) * 100) / 100 AS unattributed,
       round(CAST(b AS DOUBLE) * 100) / 100 AS backend,
       round(CAST(coalesce(c, 0) + u - b AS DOUBLE) * 100) / 100 AS gap
FROM m, un, be
