-- uses: fact_exchange_rates
SELECT target_currency, rate_date, exchange_rate
FROM fact_exchange_rates WHERE base_currency = 'EUR' AND exchange_rate > 0
