-- won_conversions: DuckDB statement over the input tables, used to check the Spark query.
SELECT conversion_key, backend_user_id, quote_id, order_id, status, revenue FROM conv
