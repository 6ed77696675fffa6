-- uses: fx_flatten
SELECT DISTINCT ON (target_currency, date) base_currency, target_currency, date, rate,
       TIMESTAMP '2025-12-03 06:00:00' AS _loaded_at
FROM fx_flatten ORDER BY fetched_at DESC, payload_id DESC
