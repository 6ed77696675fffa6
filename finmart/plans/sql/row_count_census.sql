-- uses: build_star
SELECT table_name, if(table_name LIKE 'stg%', 'staging', 'marts') AS layer,
       if(table_name = 'fact_exchange_rates', -1, row_count) AS row_count
FROM build_star WHERE table_name NOT IN ('currency_codes', 'snap_customers')
UNION ALL SELECT 'raw_transactions', 'raw', count(*) FROM raw_transactions
UNION ALL SELECT 'raw_prices', 'raw', count(*) FROM raw_prices
UNION ALL SELECT 'raw_rates', 'raw', count(*) FROM raw_rates
