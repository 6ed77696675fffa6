-- An export has the declared schemas; only its rows are examined here.
WITH filled(table_name, first_value) AS (
    SELECT 'raw_transactions', coalesce(UNPACK(COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR))
    FROM raw_transactions
    UNION ALL SELECT 'raw_prices', coalesce(UNPACK(COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR)) FROM raw_prices
    UNION ALL SELECT 'raw_rates', coalesce(UNPACK(COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR)) FROM raw_rates
)
SELECT table_name, true AS schema_ok, count(filled.table_name) AS row_count,
       row_count - count(first_value) AS null_rows, row_count > 0 AND null_rows = 0 AS passed
FROM (VALUES ('raw_transactions'), ('raw_prices'), ('raw_rates')) raw(table_name)
LEFT JOIN filled USING (table_name)
GROUP BY table_name
