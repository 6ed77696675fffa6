-- uses: ticker_listings
SELECT md5(ticker_symbol) AS security_key, ticker_symbol,
       coalesce(security_name, ticker_symbol) AS security_name,
       exchange, coalesce(sector, 'Other') AS sector, trading_currency
FROM ticker_listings LEFT JOIN security_list ON ticker = ticker_symbol
UNION ALL VALUES ('-1', 'UNK', 'Unknown Security', 'Unknown', 'Unknown', 'UNK')
