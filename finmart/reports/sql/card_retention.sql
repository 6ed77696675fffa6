-- uses: stg_transactions
WITH cards AS (
    SELECT card_number, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stg_transactions WHERE card_number IS NOT NULL GROUP BY card_number
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, transaction_date) AS INT) AS months_later,
       count(DISTINCT card_number) AS active_cards, cohort_size, active_cards / cohort_size AS retention
FROM stg_transactions JOIN cards USING (card_number) WHERE transaction_date IS NOT NULL
GROUP BY cohort_month, months_later, cohort_size
