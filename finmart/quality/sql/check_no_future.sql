-- uses: fact_transactions
SELECT transaction_key, trans_num, transaction_date, _source_loaded_at
FROM fact_transactions WHERE transaction_date > DATE '2025-12-03'
