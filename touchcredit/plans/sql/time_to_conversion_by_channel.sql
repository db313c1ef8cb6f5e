-- time_to_conversion_by_channel: DuckDB statement over the input tables, used to check the Spark query.
WITH f AS (SELECT conversion_key, source, medium, event_timestamp FROM touch WHERE i = 1),
s AS (SELECT conversion_key, max(sale_at) AS s FROM conv GROUP BY 1)
SELECT source, medium, count(*) AS conversions,
       avg((epoch_us(s) - epoch_us(event_timestamp)) / 86400000000.0) AS avg_days,
       max((epoch_us(s) - epoch_us(event_timestamp)) / 86400000000.0) AS max_days
FROM f JOIN s USING (conversion_key) WHERE s IS NOT NULL GROUP BY source, medium
