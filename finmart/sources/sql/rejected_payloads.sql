-- uses: price_payload_bars, fx_payload_rates
WITH payloads AS (
    SELECT 'market_prices' AS feed, *, 'ARRAY' AS shape, false AS has_bad_value,
           payload_id IN (SELECT payload_id FROM price_payload_bars WHERE date IS NULL) AS has_bad_date
    FROM price_payloads
    UNION ALL BY NAME
    SELECT 'exchange_rates' AS feed, *, 'OBJECT' AS shape,
           payload_id IN (SELECT payload_id FROM fx_payload_rates WHERE date IS NOT NULL AND NOT is_valid)
               AS has_bad_value,
           payload_id IN (SELECT payload_id FROM fx_payload_rates WHERE date IS NULL) AS has_bad_date
    FROM fx_payloads
)
SELECT feed, payload_id, ticker, fetched_at,
       CASE WHEN body IS NULL THEN 'no body'
            WHEN NOT json_valid(body) THEN 'not complete JSON'
            WHEN json_type(body) <> shape OR has_bad_value THEN 'unexpected shape'
            WHEN has_bad_date THEN 'invalid date' END AS rejection
FROM payloads
WHERE rejection IS NOT NULL
