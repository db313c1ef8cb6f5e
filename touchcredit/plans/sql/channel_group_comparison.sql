-- channel_group_comparison: DuckDB statement over the input tables, used to check the Spark query.
SELECT coalesce(m.channel_group, 'Unmapped') AS channel_group,
       round(((CAST(CAST(sum((CAST(floor((first_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((first_touch_revenue) - floor((first_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS first_touch, round(((CAST(CAST(sum((CAST(floor((last_touch_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((last_touch_revenue) - floor((last_touch_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS last_touch,
       round(((CAST(CAST(sum((CAST(floor((linear_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((linear_revenue) - floor((linear_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS linear, round(((CAST(CAST(sum((CAST(floor((position_based_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((position_based_revenue) - floor((position_based_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS position_based,
       round(((CAST(CAST(sum((CAST(floor((time_decay_revenue) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((time_decay_revenue) - floor((time_decay_revenue) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS time_decay
FROM cred c LEFT JOIN channel_map m ON lower(trim(c.source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = lower(trim(m.source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AND lower(trim(c.medium, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = lower(trim(m.medium, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
GROUP BY 1
