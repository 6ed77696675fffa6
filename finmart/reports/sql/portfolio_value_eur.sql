-- uses: fact_daily_prices, prices_in_eur, euro_rates
WITH usable AS (
    SELECT ticker_symbol, price_date, trading_currency, CAST(adjusted_close_price AS DOUBLE) AS close,
           CAST(exchange_rate AS DOUBLE) AS rate
    FROM fact_daily_prices JOIN prices_in_eur USING (ticker_symbol, price_date)
    WHERE adjusted_close_price > 0 AND exchange_rate IS NOT NULL
), purchases AS (
    SELECT DISTINCT ON (ticker_symbol) ticker_symbol, trading_currency, price_date AS bought_on,
           rate AS purchase_rate, 1000 * rate / close AS units
    FROM usable ORDER BY price_date
), positions AS (
    SELECT * FROM purchases JOIN (SELECT DISTINCT price_date AS value_date FROM usable) ON value_date >= bought_on
)
SELECT value_date, p.trading_currency, count(*) AS position_count,
       sum(units * close / if(p.trading_currency = 'EUR', 1, CAST(r.exchange_rate AS DOUBLE))) AS value_eur,
       sum(units * close / purchase_rate) AS constant_rate_value_eur
FROM positions p
ASOF JOIN usable u ON u.ticker_symbol = p.ticker_symbol AND value_date >= u.price_date
ASOF LEFT JOIN euro_rates r ON target_currency = p.trading_currency AND value_date >= r.rate_date
GROUP BY ALL
