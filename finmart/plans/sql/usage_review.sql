WITH reviews(as_of) AS (
    VALUES (TIMESTAMP '2025-11-03 06:00:00'), (TIMESTAMP '2025-12-03 06:00:00')
), events AS (
    SELECT *, query_id IS NOT NULL AND start_time >= as_of - INTERVAL 7 DAY AS recent
    FROM (FROM pool_metering UNION ALL BY NAME FROM query_history) JOIN reviews ON start_time <= as_of
), pools AS (
    SELECT as_of, warehouse_name, CAST(coalesce(sum(credits_used), 0) AS DECIMAL(28, 6)) AS credits,
           count(*) FILTER (recent) AS recent_statements,
           first(query_id ORDER BY total_elapsed_time DESC NULLS LAST, query_id) FILTER (recent) AS slowest_query_id
    FROM events GROUP BY ALL
)
SELECT as_of, warehouse_name, credits AS credits_used, CAST(credits * 3 AS DECIMAL(30, 6)) AS estimated_cost_usd,
       CAST(400 - 3 * sum(credits) OVER (PARTITION BY as_of) AS DECIMAL(30, 6)) AS estimated_remaining_usd,
       recent_statements, slowest_query_id
FROM pools
