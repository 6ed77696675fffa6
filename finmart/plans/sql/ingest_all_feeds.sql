-- uses: ingest_transactions, ingest_market_prices, ingest_exchange_rates
WITH feeds(feed, units, rows_loaded, table_rows) AS (
    SELECT 'transactions', (SELECT count(DISTINCT file_name) FROM csv_fields WHERE selected),
           count(*), count(*)
    FROM ingest_transactions
    UNION ALL
    SELECT 'market_prices', (SELECT count(*) FROM price_payloads),
           (SELECT count(*) FROM price_batch), count(*)
    FROM ingest_market_prices
    UNION ALL
    SELECT 'exchange_rates', (SELECT count(*) FROM fx_payloads),
           (SELECT count(*) FROM rate_batch), count(*)
    FROM ingest_exchange_rates
)
SELECT feed, units - count(payload_id) AS units_succeeded, count(payload_id) AS units_failed,
       rows_loaded, table_rows
FROM feeds LEFT JOIN rejected_payloads USING (feed)
GROUP BY feed, units, rows_loaded, table_rows
