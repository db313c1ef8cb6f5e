-- search_word_costs: DuckDB statement over the input tables, used to check the Spark query.
WITH c AS (
    SELECT row_number() OVER () AS id, gclid, cost,
           list_filter(regexp_split_to_array(lower(search_term), '[ \t\r\n]+'), lambda w: w <> '') AS w
    FROM (SELECT DISTINCT * FROM search_ad_clicks)),
p AS (
    SELECT DISTINCT id, n AS words, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM (SELECT id, w, unnest(range(1, len(w) + 1)) AS i FROM c), (VALUES (1), (2), (3)) AS lengths(n)
    WHERE i + n - 1 <= len(w)),
r AS (SELECT gclid, sum(CAST(round(linear_revenue * 100) AS BIGINT)) AS cents FROM cred GROUP BY 1)
SELECT phrase, CAST(words AS BIGINT) AS words, count(*) AS clicks,
       CAST(coalesce(round(sum(CAST(cost AS DECIMAL(38, 6))), 2), 0) AS DOUBLE) AS cost, coalesce(sum(cents), 0) / 100.0 AS revenue
FROM p JOIN c USING (id) LEFT JOIN r ON r.gclid = c.gclid
GROUP BY 1, 2
