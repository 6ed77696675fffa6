-- uses: stg_market_prices, dim_dates, dim_securities, dim_currencies
-- Returns are rounded in whole numbers, since DuckDB divides decimals as doubles.
WITH kept AS (
    SELECT DISTINCT ON (ticker_symbol, price_date) * FROM stg_market_prices
    ORDER BY _source_loaded_at DESC, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
             low_price DESC NULLS LAST, close_price DESC NULLS LAST, adjusted_close_price DESC NULLS LAST,
             volume DESC NULLS LAST
), compared AS (
    SELECT *, CAST(close_price * 10000 AS HUGEINT) AS ticks,
           nullif(lag(ticks) OVER (PARTITION BY ticker_symbol ORDER BY price_date), 0) AS earlier
    FROM kept
)
SELECT md5(ticker_symbol || '-' || price_date) AS price_key,
       coalesce((SELECT date_key FROM dim_dates WHERE date_day = price_date), '-1') AS date_key,
       coalesce((SELECT currency_key FROM dim_currencies WHERE currency_code = trading_currency), '-1')
           AS currency_key,
       security_key, ticker_symbol,
       open_price, high_price, low_price, close_price, adjusted_close_price, volume,
       sign(ticks - earlier) * sign(earlier)
           * ((abs(ticks - earlier) * 2000000 + abs(earlier)) // (2 * abs(earlier))) / 1e6 AS daily_return,
       price_date, _source_loaded_at
FROM compared JOIN (FROM dim_securities WHERE security_key <> '-1') USING (ticker_symbol)
