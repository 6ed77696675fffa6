-- uses: stg_market_prices, stg_exchange_rates
WITH natural_keys(table_name, key_1, key_2, key_date) AS (
    SELECT 'stg_exchange_rates', base_currency, target_currency, rate_date FROM stg_exchange_rates
    UNION ALL SELECT 'stg_market_prices', ticker_symbol, NULL, price_date FROM stg_market_prices
    UNION ALL SELECT 'raw_transactions', trans_num, NULL, NULL FROM raw_transactions
)
SELECT *, count(*) AS row_count FROM natural_keys WHERE key_1 IS NOT NULL GROUP BY ALL HAVING count(*) > 1
