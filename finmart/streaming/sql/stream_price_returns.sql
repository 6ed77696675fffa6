-- uses: fact_daily_prices
SELECT ticker_symbol, price_date, close_price, daily_return, _source_loaded_at FROM fact_daily_prices
