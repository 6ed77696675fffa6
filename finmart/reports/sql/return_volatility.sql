-- uses: fact_daily_prices
SELECT ticker_symbol, price_date, daily_return, CAST(count(daily_return) OVER bars AS INT) AS return_count,
       stddev_samp(daily_return) OVER bars AS volatility
FROM fact_daily_prices
WINDOW bars AS (PARTITION BY ticker_symbol ORDER BY price_date ROWS 19 PRECEDING)
