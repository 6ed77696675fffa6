-- uses: fact_transactions
SELECT year_number, month_number, category,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       ((fraud_count * 2000000 + transaction_count) // (2 * transaction_count)) / 1e6 AS fraud_rate
FROM fact_transactions JOIN dim_dates USING (date_key)
GROUP BY year_number, month_number, category
