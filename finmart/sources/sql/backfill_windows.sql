-- uses: resume_date_by_key
WITH RECURSIVE starts(feed, series, window_start) AS (
    SELECT 'market_prices', ticker, resume_date FROM resume_date_by_key
    UNION ALL
    SELECT 'exchange_rates', 'EUR', coalesce(max(date) + 1, DATE '2020-01-01') FROM raw_rates
), windows AS (
    SELECT feed, series, 1 AS window_no, window_start FROM starts
    UNION ALL
    SELECT feed, series, window_no + 1, window_start + 366 FROM windows WHERE window_start < DATE '2025-12-03'
)
SELECT *, least(window_start + 365, DATE '2025-12-03') AS window_end
FROM windows WHERE window_start < DATE '2025-12-03'
