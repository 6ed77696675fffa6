-- uses: fact_transactions
SELECT CAST(grouping(month_start, category, state) AS INT) AS rollup_level, month_start, category, state,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count, count(DISTINCT f.card_number) AS card_count
FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start FROM fact_transactions) f
JOIN dim_customers USING (customer_key)
GROUP BY CUBE (month_start, category, state)
HAVING count(*) > 0
