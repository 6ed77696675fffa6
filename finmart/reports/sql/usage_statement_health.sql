SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name, count(*) AS statement_count,
       count(*) FILTER (execution_status <> 'SUCCESS') AS failed_count,
       avg(total_elapsed_time / 1000) AS mean_seconds, max(total_elapsed_time / 1000) AS max_seconds,
       CAST(coalesce(sum(credits_used_cloud_services) FILTER (execution_status <> 'SUCCESS'), 0) AS DECIMAL(28, 6))
           AS failed_credits
FROM query_history GROUP BY usage_date, warehouse_name
