-- uses: stg_market_prices
SELECT ticker_symbol, coalesce(exchange, 'NYSE/NASDAQ') AS exchange,
       coalesce(currency, 'USD') AS trading_currency
FROM (SELECT DISTINCT ticker_symbol FROM stg_market_prices)
LEFT JOIN (
    VALUES ('.L', 'LSE', 'GBP'), ('.PA', 'Euronext Paris', 'EUR'),
           ('.DE', 'XETRA', 'EUR'), ('.SW', 'SIX', 'CHF')
) listings(suffix, exchange, currency) ON ends_with(ticker_symbol, suffix)
