-- uses: stg_exchange_rates, dim_dates, dim_currencies
SELECT md5(base_currency || '-' || target_currency || '-' || rate_date) AS rate_key,
       coalesce((SELECT date_key FROM dim_dates WHERE date_day = rate_date), '-1') AS date_key,
       coalesce((SELECT currency_key FROM dim_currencies WHERE currency_code = base_currency), '-1')
           AS base_currency_key,
       coalesce((SELECT currency_key FROM dim_currencies WHERE currency_code = target_currency), '-1')
           AS target_currency_key,
       base_currency, target_currency, exchange_rate,
       exchange_rate - lag(exchange_rate) OVER pair AS rate_change,
       rate_date, _source_loaded_at
FROM (
    SELECT DISTINCT ON (base_currency, target_currency, rate_date) * FROM stg_exchange_rates
    ORDER BY _source_loaded_at DESC, exchange_rate DESC NULLS LAST
)
WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY rate_date)
