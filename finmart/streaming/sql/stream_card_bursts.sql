-- uses: timely_transactions
WITH events AS (
    SELECT *, lag(transaction_at) OVER (PARTITION BY card_number ORDER BY transaction_at) AS previous_at
    FROM (SELECT DISTINCT card_number, trans_num, transaction_at FROM timely_transactions)
    WHERE card_number IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (transaction_at > previous_at + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY card_number ORDER BY transaction_at) AS session_no
    FROM events
)
SELECT card_number, min(transaction_at) AS first_at, max(transaction_at) AS last_at, count(*) AS event_count
FROM sessions GROUP BY card_number, session_no HAVING count(*) >= 3
