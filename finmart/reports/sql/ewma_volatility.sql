-- uses: fact_daily_prices
WITH so_far AS (
    SELECT ticker_symbol, price_date,
           list(daily_return * daily_return) FILTER (daily_return IS NOT NULL)
               OVER (PARTITION BY ticker_symbol ORDER BY price_date) AS squares
    FROM fact_daily_prices
)
SELECT ticker_symbol, price_date,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM so_far
