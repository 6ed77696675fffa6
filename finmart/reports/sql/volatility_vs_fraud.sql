-- uses: daily_facts
SELECT date_day, market_volatility, fraud_count / transaction_count AS fraud_rate,
       nullif(corr(market_volatility, fraud_rate) OVER (), 'NaN') AS correlation
FROM daily_facts WHERE transaction_count > 0 AND return_count >= 2
