-- uses: timely_transactions
SELECT date_trunc('hour', transaction_at) AS window_start, category,
       count(DISTINCT trans_num) AS transaction_count,
       count(DISTINCT trans_num) FILTER (is_fraud = 1) AS fraud_count
FROM timely_transactions GROUP BY ALL
