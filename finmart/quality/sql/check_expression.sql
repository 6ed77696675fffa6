-- uses: stg_transactions, stg_market_prices, stg_exchange_rates
SELECT 'stg_transactions' AS table_name, 'amount_positive' AS rule_name, trans_num AS entity,
       transaction_date AS row_date, CAST(transaction_amount AS DECIMAL(18, 6)) AS observed
FROM stg_transactions WHERE transaction_amount <= 0
UNION ALL
SELECT 'stg_market_prices', 'high_not_below_low', ticker_symbol, price_date, high_price - low_price
FROM stg_market_prices WHERE high_price < low_price
UNION ALL
SELECT 'stg_exchange_rates', 'rate_positive', base_currency || '/' || target_currency, rate_date,
       exchange_rate
FROM stg_exchange_rates WHERE exchange_rate <= 0
