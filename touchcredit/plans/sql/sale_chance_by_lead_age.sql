-- sale_chance_by_lead_age: DuckDB statement over the input tables, used to check the Spark query.
WITH lead_rows AS (SELECT DISTINCT ON (lead_id) * FROM crm_outcomes),
latest AS (SELECT greatest(max(created_at), max(sale_at)) AS at FROM crm_outcomes),
origin AS (
    SELECT DISTINCT ON (quote_number_after_generated) quote_number_after_generated AS quote_id, source, medium
    FROM web_events WHERE event_name = 'generate_lead' AND quote_number_after_generated IS NOT NULL
    ORDER BY quote_number_after_generated, event_timestamp NULLS LAST, source NULLS LAST, medium NULLS LAST),
aged AS (
    SELECT o.source, o.medium, coalesce(status = 'won' AND revenue > 0 AND order_id IS NOT NULL AND sale_at IS NOT NULL, false) AS is_sold,
           greatest(0, floor(epoch_us(CASE WHEN is_sold THEN sale_at ELSE latest.at END - created_at) / 86400000000))::BIGINT AS age
    FROM lead_rows l CROSS JOIN latest LEFT JOIN origin o ON o.quote_id = l.quote_id),
ages AS (SELECT source, medium, age, count(*) AS n, count(*) FILTER (WHERE is_sold) AS sold FROM aged GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY source, medium ORDER BY age DESC) AS at_risk FROM ages),
chance AS (
    SELECT *, product(1 - sold / at_risk) OVER w AS s,
           sum(CASE WHEN at_risk > sold THEN sold / (at_risk * (at_risk - sold)) END) OVER w AS spread
    FROM risk WINDOW w AS (PARTITION BY source, medium ORDER BY age))
SELECT source, medium, age AS age_days, at_risk::BIGINT AS at_risk, sold, 1 - s AS share_sold,
       CASE WHEN s = 0 THEN 1 - s ELSE greatest(0, 1 - s - 1.96 * s * sqrt(spread)) END AS lower,
       CASE WHEN s = 0 THEN 1 - s ELSE least(1, 1 - s + 1.96 * s * sqrt(spread)) END AS upper
FROM chance WHERE sold > 0
