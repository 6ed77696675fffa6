-- uses: fact_transactions
SELECT state,
       CASE WHEN latitude BETWEEN -180 AND 180 THEN CAST(floor(latitude) AS INT) END AS lat_cell,
       CASE WHEN longitude BETWEEN -180 AND 180 THEN CAST(floor(longitude) AS INT) END AS long_cell,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / transaction_count AS fraud_rate
FROM fact_transactions JOIN dim_customers USING (customer_key)
GROUP BY state, lat_cell, long_cell
