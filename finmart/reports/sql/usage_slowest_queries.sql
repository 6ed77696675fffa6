SELECT query_id, query_text, warehouse_name, execution_status, total_elapsed_time / 1000 AS elapsed_seconds,
       credits_used_cloud_services, start_time
FROM query_history WHERE start_time >= TIMESTAMP '2025-11-26 06:00:00'
ORDER BY total_elapsed_time DESC NULLS LAST, query_id LIMIT 20
