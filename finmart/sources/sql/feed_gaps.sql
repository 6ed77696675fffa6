-- uses: stg_market_prices, stg_exchange_rates
WITH days(feed, series, day) AS (
    SELECT 'market_prices', ticker_symbol, price_date FROM stg_market_prices
    UNION
    SELECT 'exchange_rates', base_currency || '/' || target_currency, rate_date FROM stg_exchange_rates
), steps AS (
    SELECT feed, series, lag(day) OVER (PARTITION BY feed, series ORDER BY day) AS previous_date,
           day AS next_date
    FROM days
)
SELECT *, CAST(len([d FOR d IN range(previous_date + 1, next_date, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS INT)
              AS missing_weekdays
FROM steps WHERE missing_weekdays >= 3
