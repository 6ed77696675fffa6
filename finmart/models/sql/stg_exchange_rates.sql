SELECT upper(trim(base_currency, ' ')) AS base_currency,
       upper(trim(target_currency, ' ')) AS target_currency,
       date AS rate_date,
       TRY_CAST(CAST(rate AS VARCHAR) AS DECIMAL(12, 6)) AS exchange_rate,
       _loaded_at AS _source_loaded_at
FROM raw_rates
