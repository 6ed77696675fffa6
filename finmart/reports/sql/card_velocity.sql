-- uses: stg_transactions
SELECT trans_num, card_number, transaction_at,
       count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       CAST(sum(transaction_amount) OVER last_day AS DECIMAL(20, 2)) AS amount_24h,
       (micros - max(micros) OVER earlier) // 1000000 AS seconds_since_previous
FROM (SELECT *, epoch_us(transaction_at) AS micros FROM stg_transactions)
WHERE card_number IS NOT NULL AND transaction_at IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_number ORDER BY micros RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY card_number ORDER BY micros RANGE 86399999999 PRECEDING),
       earlier AS (PARTITION BY card_number ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
