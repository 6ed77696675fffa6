SELECT ticker, (SELECT max(date) FROM raw_prices p WHERE p.ticker = s.ticker) AS last_date,
       coalesce((SELECT max(date) + 1 FROM raw_prices p WHERE p.ticker = s.ticker), DATE '2020-01-01')
           AS resume_date
FROM security_list s
