-- uses: fact_daily_prices
WITH spans AS (
    SELECT ticker_symbol, exchange, min(price_date) AS first_day, max(price_date) AS final_day
    FROM fact_daily_prices JOIN ticker_listings USING (ticker_symbol) GROUP BY ALL
), days AS (
    SELECT ticker_symbol, date_day AS trading_date
    FROM spans JOIN dim_dates ON date_day BETWEEN first_day AND final_day
    WHERE NOT is_weekend
      AND NOT EXISTS (FROM market_holidays h WHERE h.exchange = spans.exchange AND holiday_date = date_day)
)
SELECT d.ticker_symbol, trading_date, price_date IS DISTINCT FROM trading_date AS is_gap,
       close_price, price_date AS close_date
FROM days d
ASOF LEFT JOIN (FROM fact_daily_prices WHERE close_price IS NOT NULL) p
  ON p.ticker_symbol = d.ticker_symbol AND trading_date >= price_date
