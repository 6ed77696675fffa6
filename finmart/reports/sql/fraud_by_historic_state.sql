-- uses: point_in_time_lookup, dim_customers
SELECT CAST(year(t.transaction_at) AS INT) AS year_number, v.state,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / transaction_count AS fraud_rate,
       count(*) FILTER (v.state IS DISTINCT FROM c.state) AS moved_count
FROM stg_transactions t
JOIN point_in_time_lookup v ON v.trans_num IS NOT DISTINCT FROM t.trans_num AND v.scd_id IS NOT NULL
JOIN dim_customers c ON c.card_number = t.card_number
GROUP BY year_number, v.state
