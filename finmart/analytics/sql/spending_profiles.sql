-- uses: stg_transactions
SELECT card_number, ln(count(*)) AS log_count, avg(ln(transaction_amount)) AS mean_log_amount,
       count(DISTINCT merchant_name) / count(*) AS merchant_variety
FROM stg_transactions WHERE card_number IS NOT NULL AND transaction_amount > 0
GROUP BY card_number
