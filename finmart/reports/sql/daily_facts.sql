-- uses: fact_transactions, fact_daily_prices
SELECT date_day, count(transaction_key) AS transaction_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
       CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount, count(daily_return) AS return_count,
       avg(daily_return) AS market_return, stddev_samp(daily_return) AS market_volatility
FROM dim_dates
JOIN (
    SELECT date_key, transaction_key, transaction_amount, is_fraud FROM fact_transactions
    UNION ALL BY NAME SELECT date_key, daily_return FROM fact_daily_prices
) USING (date_key)
GROUP BY ALL
