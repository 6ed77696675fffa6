-- Every rate of every payload that is JSON, and whether its date and value are valid.
SELECT payload_id, fetched_at, 'EUR' AS base_currency, quotes.key AS target_currency,
       CAST(try_strptime(days.key, '%Y-%m-%d') AS DATE) AS date, TRY_CAST(quotes.value AS DOUBLE) AS rate,
       date IS NOT NULL AND days.type = 'OBJECT' AND quotes.type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
           AS is_valid
FROM (SELECT *, if(json_valid(body), body, NULL) -> 'rates' AS rates FROM fx_payloads),
     json_each(if(json_type(rates) = 'NULL', NULL, rates)) days,
     json_each(days.value) quotes
