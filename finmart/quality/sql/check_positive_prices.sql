-- uses: fact_daily_prices
SELECT price_key, ticker_symbol, price_date, close_price
FROM fact_daily_prices WHERE coalesce(close_price, 0) <= 0
