WITH arrivals AS (
    SELECT trans_num, CAST(_loaded_at AS DATE) AS load_date,
           load_date - CAST(trans_date_trans_time AS DATE) AS delay,
           min(load_date) OVER (PARTITION BY trans_num) AS first_load_date
    FROM raw_transactions
)
SELECT load_date, count(*) AS row_count,
       count(DISTINCT trans_num) FILTER (load_date = first_load_date) AS new_transactions,
       count(DISTINCT trans_num) FILTER (load_date > first_load_date) AS resent_transactions,
       count(*) FILTER (delay > 1) AS late_rows, CAST(max(delay) AS INT) AS max_delay_days
FROM arrivals GROUP BY load_date
