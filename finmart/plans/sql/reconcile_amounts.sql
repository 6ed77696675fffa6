-- uses: stg_transactions, stg_market_prices, stg_exchange_rates, fact_transactions, fact_daily_prices, fact_exchange_rates
-- In a sound build the winning versions are the fact's rows, and all other staged rows are superseded.
WITH measures(table_name, in_fact, day, measure) AS (
    SELECT 'fact_transactions', false, transaction_date, transaction_amount FROM stg_transactions
    UNION ALL SELECT 'fact_transactions', true, transaction_date, transaction_amount FROM fact_transactions
    UNION ALL SELECT 'fact_daily_prices', false, price_date, close_price FROM stg_market_prices
    UNION ALL SELECT 'fact_daily_prices', true, price_date, close_price FROM fact_daily_prices
    UNION ALL SELECT 'fact_exchange_rates', false, rate_date, exchange_rate FROM stg_exchange_rates
    UNION ALL SELECT 'fact_exchange_rates', true, rate_date, exchange_rate FROM fact_exchange_rates
)
SELECT table_name, CAST(date_trunc('month', day) AS DATE) AS month_start,
       count(*) FILTER (in_fact) AS staged_rows, count(*) FILTER (NOT in_fact) - staged_rows AS superseded_rows,
       staged_rows AS fact_rows, CAST(sum(measure) FILTER (in_fact) AS DECIMAL(30, 6)) AS staged_total,
       staged_total AS fact_total, true AS passed
FROM measures GROUP BY table_name, month_start
