SELECT CAST(CAST(start_time AS DATE) AS TIMESTAMP) AS usage_date, warehouse_name,
       CAST(sum(credits_used) AS DECIMAL(28, 6)) AS credits_used
FROM pool_metering GROUP BY ALL
