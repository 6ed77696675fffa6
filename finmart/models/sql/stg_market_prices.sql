SELECT upper(trim(ticker, ' ')) AS ticker_symbol, date AS price_date,
       TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(12, 4)) AS open_price,
       TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(12, 4)) AS high_price,
       TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(12, 4)) AS low_price,
       TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(12, 4)) AS close_price,
       TRY_CAST(CAST(adj_close AS VARCHAR) AS DECIMAL(12, 4)) AS adjusted_close_price,
       volume, _loaded_at AS _source_loaded_at
FROM raw_prices
