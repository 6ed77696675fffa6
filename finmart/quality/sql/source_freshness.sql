WITH newest(table_name, max_loaded_at) AS (
    SELECT 'raw_transactions', max(_loaded_at) FROM raw_transactions
    UNION ALL SELECT 'raw_prices', max(_loaded_at) FROM raw_prices
    UNION ALL SELECT 'raw_rates', max(_loaded_at) FROM raw_rates
)
SELECT *, date_sub('second', max_loaded_at, TIMESTAMP '2025-12-03 06:00:00') AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 30 * 86400 THEN 'error'
            WHEN age_seconds > 7 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM newest
