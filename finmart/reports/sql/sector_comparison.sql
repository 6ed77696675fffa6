-- uses: fact_daily_prices
SELECT sector, CAST(date_trunc('month', price_date) AS DATE) AS month_start,
       count(DISTINCT security_key) AS ticker_count, count(daily_return) AS return_count,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS return_stddev
FROM fact_daily_prices JOIN dim_securities USING (security_key) GROUP BY ALL
