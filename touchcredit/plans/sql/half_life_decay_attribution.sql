-- half_life_decay_attribution: DuckDB statement over the input tables, used to check the Spark query.
WITH t AS (SELECT *, pow(0.5, (epoch_us(sale_at) - epoch_us(event_timestamp)) / (7 * 86400000000.0)) AS w
           FROM pairs WHERE sale_at IS NOT NULL AND event_timestamp IS NOT NULL AND event_timestamp <= sale_at),
c AS (SELECT lead_id, count(*) AS copies FROM conv GROUP BY 1),
s AS (SELECT lead_id, sum(w) AS ws FROM t GROUP BY 1)
SELECT source, medium, count(*) AS touches, round(((CAST(CAST(sum((CAST(floor((revenue * w * copies / ws) * 1048576.0) AS HUGEINT) * 4398046511104 + CAST(((revenue * w * copies / ws) - floor((revenue * w * copies / ws) * 1048576.0) / 1048576.0) * 4611686018427387904.0 AS HUGEINT))) AS VARCHAR) AS DOUBLE) / 4611686018427387904.0)) * 100) / 100 AS half_life_revenue
FROM t JOIN s USING (lead_id) JOIN c USING (lead_id) GROUP BY source, medium
