-- uses: stg_transactions
SELECT trans_num, column_name, _source_loaded_at
FROM stg_transactions, LATERAL (
    VALUES ('trans_num', trans_num IS NULL), ('transaction_at', transaction_at IS NULL),
           ('transaction_date', transaction_date IS NULL), ('transaction_amount', transaction_amount IS NULL),
           ('merchant_name', merchant_name IS NULL)
) required(column_name, is_missing)
WHERE is_missing
