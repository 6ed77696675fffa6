-- uses: rate_batch
SELECT b.* FROM rate_batch b LEFT JOIN raw_rates USING (base_currency, target_currency, date)
UNION ALL BY NAME
SELECT * FROM raw_rates ANTI JOIN rate_batch USING (base_currency, target_currency, date)
