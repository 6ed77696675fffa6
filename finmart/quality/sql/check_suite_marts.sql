-- uses: snap_customers, check_accepted_values, check_no_future, check_positive_prices, check_positive_rates
WITH declared(table_name, unique_columns, foreign_keys, required) AS (
    VALUES ('dim_dates', ['date_key', 'date_day'], [], []),
           ('dim_currencies', ['currency_key'], [], ['currency_code']),
           ('dim_customers', ['customer_key'], [], []),
           ('dim_merchants', ['merchant_key'], [], ['merchant_name', 'category']),
           ('dim_securities', ['security_key'], [], ['ticker_symbol']),
           ('fact_transactions', ['transaction_key'],
            ['date_key', 'currency_key', 'customer_key', 'merchant_key'],
            ['trans_num', 'transaction_amount', 'is_fraud']),
           ('fact_daily_prices', ['price_key'], ['date_key', 'currency_key', 'security_key'],
            ['ticker_symbol', 'close_price']),
           ('fact_exchange_rates', ['rate_key'], ['date_key', 'base_currency_key', 'target_currency_key'],
            ['exchange_rate']),
           ('snap_customers', [], [], ['card_number'])
), checks(table_name, column_name, check_name) AS (
    SELECT table_name, unnest(unique_columns || foreign_keys || required), 'not_null' FROM declared
    UNION ALL SELECT table_name, unnest(unique_columns), 'unique' FROM declared
    UNION ALL SELECT table_name, unnest(foreign_keys), 'relationships' FROM declared
), records(table_name, record) AS (
    SELECT 'dim_dates', to_json(t) FROM dim_dates t
    UNION ALL SELECT 'dim_currencies', to_json(t) FROM dim_currencies t
    UNION ALL SELECT 'dim_customers', to_json(t) FROM dim_customers t
    UNION ALL SELECT 'dim_merchants', to_json(t) FROM dim_merchants t
    UNION ALL SELECT 'dim_securities', to_json(t) FROM dim_securities t
    UNION ALL SELECT 'fact_transactions', to_json(t) FROM fact_transactions t
    UNION ALL SELECT 'fact_daily_prices', to_json(t) FROM fact_daily_prices t
    UNION ALL SELECT 'fact_exchange_rates', to_json(t) FROM fact_exchange_rates t
    UNION ALL SELECT 'snap_customers', to_json(t) FROM snap_customers t
), cells AS (
    SELECT checks.*, record ->> column_name AS cell, count(record) AS copies
    FROM checks LEFT JOIN records USING (table_name) GROUP BY ALL
), members AS (
    SELECT column_name AS key_name, cell AS member FROM cells
    WHERE table_name LIKE 'dim%' AND check_name = 'unique'
), outcomes(table_name, column_name, check_name, failures) AS (
    SELECT table_name, column_name, check_name,
           CAST(CASE check_name
               WHEN 'not_null' THEN sum(if(cell IS NULL, copies, 0))
               WHEN 'unique' THEN count(cell) FILTER (copies > 1)
               ELSE sum(if(cell IS NOT NULL AND member IS NULL, copies, 0)) END AS BIGINT)
    FROM cells LEFT JOIN members ON member = cell AND ends_with(column_name, key_name)
    GROUP BY table_name, column_name, check_name
    UNION ALL
    SELECT 'dim_customers', 'gender', 'accepted_values', count(*)
    FROM check_accepted_values WHERE table_name = 'dim_customers'
    UNION ALL
    SELECT 'fact_transactions', 'is_fraud', 'accepted_values', count(*)
    FROM check_accepted_values WHERE table_name = 'fact_transactions'
    UNION ALL
    SELECT 'fact_transactions', 'transaction_date', 'check_no_future', count(*) FROM check_no_future
    UNION ALL
    SELECT 'fact_daily_prices', 'close_price', 'check_positive_prices', count(*) FROM check_positive_prices
    UNION ALL
    SELECT 'fact_exchange_rates', 'exchange_rate', 'check_positive_rates', count(*) FROM check_positive_rates
    UNION ALL
    SELECT 'fact_transactions', '*', 'count_match',
           CAST(count(*) <> (SELECT count(*) FROM stg_transactions) AS BIGINT)
    FROM fact_transactions
)
SELECT *, failures = 0 AS passed FROM outcomes
