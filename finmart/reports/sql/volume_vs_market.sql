-- uses: daily_facts
SELECT date_day, transaction_count, total_amount, return_count, market_return FROM daily_facts
