-- uses: fact_exchange_rates
SELECT rate_key, base_currency, target_currency, rate_date, exchange_rate
FROM fact_exchange_rates WHERE coalesce(exchange_rate, 0) <= 0
