-- uses: fact_daily_prices
WITH returns AS (
    SELECT ticker_symbol, daily_return AS own, avg(daily_return) OVER (PARTITION BY price_date) AS market
    FROM fact_daily_prices WHERE daily_return IS NOT NULL
)
SELECT ticker_symbol, count(*) AS day_count,
       CASE WHEN day_count >= 20 AND count(DISTINCT market) > 1 THEN regr_slope(own, market) END AS beta,
       CASE WHEN beta IS NOT NULL AND count(DISTINCT own) > 1 THEN corr(own, market) END AS correlation
FROM returns GROUP BY ticker_symbol
