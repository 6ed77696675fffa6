-- uses: build_star
SELECT source_table, target_table, s.row_count AS source_count, t.row_count AS target_count,
       source_count = target_count AS passed,
       if(bool_and(passed) OVER (), 'COMPLETED', 'COMPLETED WITH WARNINGS') AS run_status
FROM (
    VALUES ('stg_transactions', 'fact_transactions'), ('stg_market_prices', 'fact_daily_prices'),
           ('stg_exchange_rates', 'fact_exchange_rates')
) pairs(source_table, target_table)
JOIN build_star s ON s.table_name = source_table
JOIN build_star t ON t.table_name = target_table
