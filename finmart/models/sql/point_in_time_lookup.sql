-- uses: stg_transactions, snap_customers
SELECT t.trans_num, t.card_number, t.transaction_at,
       v.scd_id, v.valid_from, v.city, v.state, v.zip_code, v.job
FROM stg_transactions t
LEFT JOIN snap_customers v
  ON v.card_number = t.card_number
 AND t.transaction_at >= v.valid_from AND t.transaction_at < coalesce(v.valid_to, 'infinity')
