-- uses: fact_daily_prices, dim_securities
WITH moves AS (
    SELECT exchange, price_date,
           adjusted_close_price / lag(adjusted_close_price) OVER (PARTITION BY security_key ORDER BY price_date) - 1
               AS move
    FROM fact_daily_prices JOIN dim_securities USING (security_key) WHERE adjusted_close_price > 0
)
SELECT exchange, price_date, count(*) AS ticker_count, avg(move) AS index_return,
       100 * product(1 + index_return) OVER (PARTITION BY exchange ORDER BY price_date) AS index_level
FROM moves WHERE move IS NOT NULL GROUP BY exchange, price_date
