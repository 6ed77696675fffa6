-- uses: fact_transactions, fact_daily_prices, fact_exchange_rates
SELECT year_number, month_number, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       avg(close_price) AS mean_close, avg(exchange_rate) AS mean_rate
FROM dim_dates
LEFT JOIN (
    SELECT date_key, transaction_amount FROM fact_transactions
    UNION ALL BY NAME SELECT date_key, close_price FROM fact_daily_prices
    UNION ALL BY NAME SELECT date_key, exchange_rate FROM fact_exchange_rates
) USING (date_key)
GROUP BY ALL
