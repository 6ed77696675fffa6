-- uses: fact_daily_prices, euro_rates
WITH rated AS (
    SELECT ticker_symbol, price_date, trading_currency, close_price,
           if(trading_currency = 'EUR', price_date, r.rate_date) AS rate_date,
           CAST(if(trading_currency = 'EUR', 1, r.exchange_rate) AS DECIMAL(12, 6)) AS exchange_rate
    FROM fact_daily_prices JOIN ticker_listings USING (ticker_symbol)
    ASOF LEFT JOIN euro_rates r ON target_currency = trading_currency AND price_date >= r.rate_date
), scaled AS (
    SELECT *, CAST(close_price * 10000 AS HUGEINT) AS ticks, CAST(exchange_rate * 1000000 AS HUGEINT) AS pips
    FROM rated
)
SELECT * EXCLUDE (ticks, pips),
       CAST(sign(ticks) * ((abs(ticks) * 2000000 + pips) // (2 * pips)) * 0.0001 AS DECIMAL(20, 4))
           AS close_eur
FROM scaled
