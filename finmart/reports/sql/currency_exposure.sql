-- uses: fact_transactions, fact_exchange_rates
WITH amounts AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, currency_code,
           CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount
    FROM fact_transactions JOIN dim_currencies USING (currency_key) WHERE date_key <> '-1' GROUP BY ALL
)
SELECT amounts.*, avg(exchange_rate) AS mean_rate, CAST(sum(rate_change) AS DECIMAL(23, 6)) AS net_rate_change
FROM amounts
LEFT JOIN fact_exchange_rates
  ON base_currency = 'EUR' AND target_currency = currency_code
 AND date_trunc('month', rate_date) = month_start
GROUP BY ALL
