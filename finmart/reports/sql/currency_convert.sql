-- uses: fact_transactions, euro_rates
WITH rated AS (
    SELECT transaction_key, transaction_date, transaction_amount, rate_date, exchange_rate,
           CAST(transaction_amount * 100 AS HUGEINT) AS cents,
           CAST(exchange_rate * 1000000 AS HUGEINT) AS pips
    FROM fact_transactions
    ASOF LEFT JOIN (FROM euro_rates WHERE target_currency = 'USD') ON transaction_date >= rate_date
)
SELECT * EXCLUDE (cents, pips),
       CAST(sign(cents) * ((abs(cents) * 2000000 + pips) // (2 * pips)) * 0.01 AS DECIMAL(18, 2))
           AS amount_eur
FROM rated
