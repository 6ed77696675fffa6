-- uses: check_suite_staging, check_suite_marts, reconcile_counts
-- The summary of a first daily run, given raw tables into which the day's feeds are already loaded.
WITH sizes AS (
    SELECT table_name, row_count FROM build_star WHERE table_name NOT IN ('currency_codes', 'snap_customers')
    UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
    UNION ALL SELECT 'raw_prices', count(*) FROM raw_prices
    UNION ALL SELECT 'raw_rates', count(*) FROM raw_rates
), checks AS (
    FROM check_suite_staging UNION ALL FROM check_suite_marts
)
SELECT table_name, row_count,
       (SELECT count(*) FROM checks c WHERE c.table_name = s.table_name AND NOT passed) AS failed_checks,
       (SELECT passed FROM reconcile_counts WHERE target_table = s.table_name) AS reconciled,
       (SELECT DISTINCT run_status FROM reconcile_counts) AS run_status
FROM sizes s
