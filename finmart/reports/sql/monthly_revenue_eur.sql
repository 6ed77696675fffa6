-- uses: currency_convert
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS transaction_count, count(*) - count(amount_eur) AS unconverted_count,
       CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS revenue_usd,
       CAST(sum(amount_eur) AS DECIMAL(28, 2)) AS revenue_eur
FROM currency_convert GROUP BY ALL
