SELECT warehouse_name, CAST(sum(m.credits_used) AS DECIMAL(28, 6)) AS credits_used,
       CAST(sum(m.credits_used) * 3 AS DECIMAL(30, 6)) AS estimated_cost_usd, count(*) AS num_intervals
FROM pool_metering m GROUP BY ALL
