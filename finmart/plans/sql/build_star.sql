-- uses: fact_transactions, fact_daily_prices, fact_exchange_rates
WITH published(table_name, row_count, total) AS (
    SELECT 'currency_codes', count(*), NULL FROM currency_codes
    UNION ALL SELECT 'stg_transactions', count(*), sum(transaction_amount)::VARCHAR FROM stg_transactions
    UNION ALL SELECT 'stg_market_prices', count(*), sum(close_price)::VARCHAR FROM stg_market_prices
    UNION ALL SELECT 'stg_exchange_rates', count(*), sum(exchange_rate)::VARCHAR FROM stg_exchange_rates
    UNION ALL SELECT 'snap_customers', count(DISTINCT card_number), NULL FROM stg_transactions
    UNION ALL SELECT 'dim_dates', count(*), NULL FROM dim_dates
    UNION ALL SELECT 'dim_currencies', count(*), NULL FROM dim_currencies
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'dim_merchants', count(*), NULL FROM dim_merchants
    UNION ALL SELECT 'dim_securities', count(*), NULL FROM dim_securities
    UNION ALL SELECT 'fact_transactions', count(*), sum(transaction_amount)::VARCHAR FROM fact_transactions
    UNION ALL SELECT 'fact_daily_prices', count(*), sum(close_price)::VARCHAR FROM fact_daily_prices
    UNION ALL SELECT 'fact_exchange_rates', count(*), sum(exchange_rate)::VARCHAR FROM fact_exchange_rates
)
SELECT table_name, row_count, CAST(total AS DECIMAL(30, 6)) AS measure_total FROM published
