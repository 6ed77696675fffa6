SELECT CAST(credits AS DECIMAL(28, 6)) AS total_credits_used,
       CAST(credits * 3 AS DECIMAL(30, 6)) AS estimated_cost_usd,
       CAST(400 - credits * 3 AS DECIMAL(30, 6)) AS estimated_remaining_usd
FROM (SELECT sum(credits_used) AS credits FROM pool_metering)
