-- uses: fact_transactions
SELECT transaction_key, transaction_date,
       repeat('*', length(f.card_number::VARCHAR) - 4) || right(f.card_number::VARCHAR, 4) AS masked_card,
       merchant_name, f.category, state, age_group, transaction_amount, is_fraud
FROM fact_transactions f JOIN dim_merchants USING (merchant_key) JOIN dim_customers USING (customer_key)
