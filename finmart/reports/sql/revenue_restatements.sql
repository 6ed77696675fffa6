-- uses: transaction_versions
-- For each month, staging is done again over the rows that had been loaded by its close.
WITH loaded AS (
    SELECT * FROM transaction_versions WHERE _source_loaded_at <= TIMESTAMP '2025-12-03 06:00:00'
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
           month_start + INTERVAL 1 MONTH + INTERVAL 4 DAY AS closed_at,
           closed_at <= TIMESTAMP '2025-12-03 06:00:00' AS is_closed
    FROM loaded
), both_times AS (
    SELECT months.*, transaction_date, transaction_amount, true AS reported
    FROM months JOIN loaded ON _source_loaded_at < closed_at
    QUALIFY version_no = max(version_no) OVER (PARTITION BY month_start, trans_num)
    UNION ALL
    SELECT months.*, transaction_date, transaction_amount, false
    FROM months JOIN (FROM loaded QUALIFY version_no = max(version_no) OVER (PARTITION BY trans_num))
        ON date_trunc('month', transaction_date) = month_start
)
SELECT month_start, closed_at, is_closed,
       if(is_closed, count(*) FILTER (reported), NULL) AS reported_count,
       count(*) FILTER (NOT reported) AS current_count,
       CAST(if(is_closed, coalesce(sum(transaction_amount) FILTER (reported), 0), NULL) AS DECIMAL(20, 2))
           AS reported_amount,
       CAST(coalesce(sum(transaction_amount) FILTER (NOT reported), 0) AS DECIMAL(20, 2)) AS current_amount,
       CAST(current_amount - reported_amount AS DECIMAL(20, 2)) AS restated_by
FROM both_times WHERE date_trunc('month', transaction_date) = month_start GROUP BY month_start, closed_at, is_closed
