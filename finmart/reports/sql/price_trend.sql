-- uses: fact_daily_prices
SELECT ticker_symbol, price_date, close_price,
       CAST(count(close_price) OVER bars AS INT) AS close_count, avg(close_price) OVER bars AS moving_average
FROM fact_daily_prices
WINDOW bars AS (PARTITION BY ticker_symbol ORDER BY price_date ROWS 19 PRECEDING)
