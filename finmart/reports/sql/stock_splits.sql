-- uses: fact_daily_prices
SELECT ticker_symbol, price_date,
       (adjusted_close_price / lag(adjusted_close_price) OVER series) / (close_price / lag(close_price) OVER series)
           AS split_ratio,
       daily_return
FROM fact_daily_prices WHERE close_price > 0 AND adjusted_close_price > 0
WINDOW series AS (PARTITION BY ticker_symbol ORDER BY price_date)
QUALIFY split_ratio >= 1.4 OR split_ratio <= 1 / 1.4
