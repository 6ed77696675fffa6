-- uses: stg_transactions
WITH frauds AS (
    SELECT *, lag(transaction_at) OVER (PARTITION BY card_number ORDER BY transaction_at) AS previous_at
    FROM stg_transactions WHERE is_fraud = 1 AND card_number IS NOT NULL AND transaction_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (transaction_at > previous_at + INTERVAL 24 HOUR)
                  OVER (PARTITION BY card_number ORDER BY transaction_at) AS episode_no
    FROM frauds
)
SELECT card_number, min(transaction_at) AS first_at, max(transaction_at) AS last_at, count(*) AS fraud_count,
       CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount
FROM numbered GROUP BY card_number, episode_no
