-- uses: ingest_transactions
SELECT * FROM ingest_transactions UNION ALL BY NAME SELECT * FROM raw_transactions
