-- uses: fact_transactions
SELECT age_group, gender, count(DISTINCT f.card_number) AS customer_count,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / transaction_count AS fraud_rate
FROM fact_transactions f JOIN dim_customers USING (customer_key)
GROUP BY age_group, gender
