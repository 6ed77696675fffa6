-- uses: transaction_versions
WITH loads AS (
    SELECT * FROM transaction_versions WHERE trans_num IS NOT NULL
    QUALIFY version_no = max(version_no) OVER (PARTITION BY trans_num, _source_loaded_at)
)
SELECT n.trans_num, n._source_loaded_at AS corrected_at, o._source_loaded_at AS previous_loaded_at,
       concat_ws(',', if(n.transaction_at IS DISTINCT FROM o.transaction_at, 'transaction_at', NULL),
                      if(n.transaction_amount IS DISTINCT FROM o.transaction_amount, 'transaction_amount', NULL),
                      if(n.category IS DISTINCT FROM o.category, 'category', NULL),
                      if(n.is_fraud IS DISTINCT FROM o.is_fraud, 'is_fraud', NULL)) AS changed_columns,
       n.transaction_amount - o.transaction_amount AS amount_change, o.is_fraud AS previous_is_fraud, n.is_fraud
FROM loads n ASOF JOIN loads o ON n.trans_num = o.trans_num AND n._source_loaded_at > o._source_loaded_at
WHERE changed_columns <> ''
