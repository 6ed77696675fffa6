-- uses: transaction_versions
SELECT * FROM transaction_versions
WHERE trans_num IS NOT NULL
  AND transaction_at BETWEEN _source_loaded_at - INTERVAL 72 HOUR AND _source_loaded_at
