-- uses: price_batch
SELECT b.* FROM price_batch b LEFT JOIN raw_prices USING (ticker, date)
UNION ALL BY NAME
SELECT * FROM raw_prices ANTI JOIN price_batch USING (ticker, date)
