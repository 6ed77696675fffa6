-- uses: fact_transactions, fact_daily_prices, fact_exchange_rates
-- The calendar and the currencies do not go stale, so only a date outside the calendar can miss them.
WITH stale AS (
    SELECT * FROM transaction_versions WHERE _source_loaded_at < TIMESTAMP '2025-07-01'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY trans_num)
)
SELECT 'fact_transactions' AS table_name, 'date_key' AS column_name, transaction_key AS fact_key,
       date_key AS missing_key
FROM fact_transactions ANTI JOIN dim_dates USING (date_key)
UNION ALL
SELECT 'fact_daily_prices', 'date_key', price_key, date_key
FROM fact_daily_prices ANTI JOIN dim_dates USING (date_key)
UNION ALL
SELECT 'fact_exchange_rates', 'date_key', rate_key, date_key
FROM fact_exchange_rates ANTI JOIN dim_dates USING (date_key)
UNION ALL
SELECT 'fact_transactions', 'customer_key', transaction_key, customer_key
FROM fact_transactions ANTI JOIN stale USING (card_number) WHERE customer_key <> '-1'
UNION ALL
SELECT 'fact_transactions', 'merchant_key', transaction_key, merchant_key
FROM fact_transactions ANTI JOIN stale ON merchant_key = md5(merchant_name) WHERE merchant_key <> '-1'
UNION ALL
SELECT 'fact_daily_prices', 'security_key', price_key, security_key
FROM fact_daily_prices
ANTI JOIN (FROM stg_market_prices WHERE _source_loaded_at < TIMESTAMP '2025-07-01') USING (ticker_symbol)
