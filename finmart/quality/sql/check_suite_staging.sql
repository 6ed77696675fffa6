-- uses: stg_market_prices, check_accepted_values
WITH required(table_name, column_names) AS (
    VALUES ('raw_transactions', ['trans_num']),
           ('raw_prices', ['ticker', 'date', 'close']),
           ('raw_rates', ['base_currency', 'target_currency', 'date', 'rate']),
           ('currency_codes', ['currency_code', 'currency_name', 'region']),
           ('stg_transactions',
            ['trans_num', 'transaction_at', 'transaction_date', 'transaction_amount', 'merchant_name']),
           ('stg_market_prices', ['ticker_symbol', 'price_date', 'close_price']),
           ('stg_exchange_rates', ['base_currency', 'target_currency', 'rate_date', 'exchange_rate'])
), checks(table_name, column_name, check_name) AS (
    SELECT table_name, unnest(column_names), 'not_null' FROM required
    UNION ALL
    VALUES ('currency_codes', 'currency_code', 'unique'), ('stg_transactions', 'trans_num', 'unique'),
           ('raw_rates', 'target_currency', 'accepted_values'),
           ('stg_exchange_rates', 'target_currency', 'accepted_values'),
           ('stg_transactions', 'gender', 'accepted_values'),
           ('stg_transactions', 'is_fraud', 'accepted_values')
), records(table_name, record) AS (
    SELECT 'raw_transactions', to_json(t) FROM raw_transactions t
    UNION ALL SELECT 'raw_prices', to_json(t) FROM raw_prices t
    UNION ALL SELECT 'raw_rates', to_json(t) FROM raw_rates t
    UNION ALL SELECT 'currency_codes', to_json(t) FROM currency_codes t
    UNION ALL SELECT 'stg_transactions', to_json(t) FROM stg_transactions t
    UNION ALL SELECT 'stg_market_prices', to_json(t) FROM stg_market_prices t
    UNION ALL SELECT 'stg_exchange_rates', to_json(t) FROM stg_exchange_rates t
), cells AS (
    SELECT checks.*, record ->> column_name AS cell, count(record) AS copies
    FROM checks LEFT JOIN records USING (table_name) GROUP BY ALL
)
SELECT c.table_name, c.column_name, check_name,
       CAST(CASE check_name
           WHEN 'not_null' THEN sum(if(cell IS NULL, copies, 0))
           WHEN 'unique' THEN count(cell) FILTER (copies > 1)
           ELSE count(bad_value) END AS BIGINT) AS failures,
       failures = 0 AS passed
FROM cells c
LEFT JOIN check_accepted_values a
  ON a.table_name = c.table_name AND a.column_name = c.column_name AND bad_value = cell
GROUP BY c.table_name, c.column_name, check_name
