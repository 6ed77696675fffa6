-- uses: fact_daily_prices
-- Falls are rounded in whole numbers, since DuckDB divides decimals as doubles.
WITH bars AS (
    SELECT ticker_symbol, price_date, CAST(adjusted_close_price * 10000 AS HUGEINT) AS ticks,
           max(ticks) OVER (PARTITION BY ticker_symbol ORDER BY price_date) AS high,
           ((high - ticks) * 2000000 + high) // (2 * high) AS fall
    FROM fact_daily_prices WHERE adjusted_close_price > 0
)
SELECT ticker_symbol, -fall / 1e6 AS max_drawdown,
       (SELECT max(price_date) FROM bars b
        WHERE b.ticker_symbol = t.ticker_symbol AND b.price_date < t.price_date AND b.ticks = t.high) AS peak_date,
       price_date AS trough_date,
       (SELECT min(price_date) FROM bars b
        WHERE b.ticker_symbol = t.ticker_symbol AND b.price_date > t.price_date AND b.ticks >= t.high) AS recovery_date
FROM (SELECT DISTINCT ON (ticker_symbol) * FROM bars WHERE fall > 0 ORDER BY fall DESC, price_date) t
