-- uses: fact_daily_prices
SELECT ticker_symbol, CAST(date_trunc('month', price_date) AS DATE) AS month_start, count(*) AS bar_count,
       CAST(sum(volume) AS BIGINT) AS total_volume, avg(volume) AS mean_volume, max(volume) AS peak_volume,
       first(price_date ORDER BY volume DESC, price_date) FILTER (volume IS NOT NULL) AS peak_date
FROM fact_daily_prices GROUP BY ALL
