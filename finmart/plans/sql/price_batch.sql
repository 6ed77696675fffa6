-- uses: ohlcv_normalize
SELECT DISTINCT ON (ticker, date) ticker, date, open, high, low, close, adj_close, volume,
       TIMESTAMP '2025-12-03 06:00:00' AS _loaded_at
FROM ohlcv_normalize ORDER BY fetched_at DESC, payload_id DESC, bar_no DESC
