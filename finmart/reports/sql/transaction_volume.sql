-- uses: fact_transactions
SELECT grain, CAST(date_trunc(grain, transaction_date) AS DATE) AS period_start,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM fact_transactions WHERE date_key <> '-1')
GROUP BY ALL
