-- uses: stg_transactions, dim_dates, dim_currencies, dim_customers, dim_merchants
SELECT md5(coalesce(trans_num, '_null_')) AS transaction_key,
       coalesce((SELECT date_key FROM dim_dates WHERE date_day = t.transaction_date), '-1') AS date_key,
       coalesce((SELECT currency_key FROM dim_currencies WHERE currency_code = 'USD'), '-1') AS currency_key,
       coalesce((SELECT customer_key FROM dim_customers WHERE card_number = t.card_number), '-1')
           AS customer_key,
       coalesce((SELECT merchant_key FROM dim_merchants
                 WHERE merchant_name = t.merchant_name AND merchant_key <> '-1'), '-1') AS merchant_key,
       trans_num, card_number, transaction_amount, is_fraud, transaction_at, transaction_date, category,
       _source_loaded_at
FROM stg_transactions t
