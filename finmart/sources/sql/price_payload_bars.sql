-- Every element of every payload that is a JSON array, as a bar. Its date is null if it has no valid one.
WITH elements AS (
    SELECT payload_id, ticker, fetched_at, unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$[*]') AS bars FROM price_payloads)
), members AS (
    SELECT payload_id, bar_no, replace(lower(trim(key, ' ')), ' ', '_') AS name, value ->> '$' AS text,
           if(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(value AS DOUBLE), NULL) AS number
    FROM elements, json_each(bar)
)
SELECT payload_id, CAST(bar_no AS INT) AS bar_no, ticker, fetched_at,
       CAST(try_strptime(max(left(text, 10)) FILTER (name = 'date'), '%Y-%m-%d') AS DATE) AS date,
       max(number) FILTER (name = 'open') AS open, max(number) FILTER (name = 'high') AS high,
       max(number) FILTER (name = 'low') AS low, max(number) FILTER (name = 'close') AS close,
       max(number) FILTER (name = 'adj_close') AS adj_close,
       TRY_CAST(max(number) FILTER (name = 'volume' AND number = floor(number)) AS BIGINT) AS volume
FROM elements LEFT JOIN members USING (payload_id, bar_no)
GROUP BY ALL
