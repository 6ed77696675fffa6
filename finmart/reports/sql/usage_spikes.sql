-- uses: usage_daily
SELECT today.*, CAST(sum(earlier.credits_used) AS DECIMAL(28, 6)) AS prior_credits
FROM usage_daily today
JOIN usage_daily earlier
  ON earlier.warehouse_name IS NOT DISTINCT FROM today.warehouse_name
 AND date_diff('day', earlier.usage_date, today.usage_date) BETWEEN 1 AND 7
GROUP BY today.usage_date, today.warehouse_name, today.credits_used
HAVING prior_credits > 0 AND today.credits_used > prior_credits
