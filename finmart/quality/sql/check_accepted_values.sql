-- uses: stg_exchange_rates, fact_transactions
WITH domains(domain, accepted) AS (
    VALUES ('currency', ['USD', 'GBP', 'CHF', 'JPY', 'CAD', 'AUD']), ('gender', ['M', 'F']),
           ('gender or unknown', ['M', 'F', 'U']), ('label', ['0', '1'])
), seen(table_name, column_name, bad_value, domain) AS (
    SELECT 'raw_rates', 'target_currency', target_currency, 'currency' FROM raw_rates
    UNION ALL
    SELECT 'stg_exchange_rates', 'target_currency', target_currency, 'currency' FROM stg_exchange_rates
    UNION ALL SELECT 'stg_transactions', 'gender', gender, 'gender' FROM stg_transactions
    UNION ALL SELECT 'dim_customers', 'gender', gender, 'gender or unknown' FROM dim_customers
    UNION ALL SELECT 'stg_transactions', 'is_fraud', is_fraud::VARCHAR, 'label' FROM stg_transactions
    UNION ALL SELECT 'fact_transactions', 'is_fraud', is_fraud::VARCHAR, 'label' FROM fact_transactions
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM seen JOIN domains USING (domain) WHERE NOT list_contains(accepted, bad_value) GROUP BY ALL
