-- uses: ingest_transactions
WITH numbers AS (
    SELECT trans_num, bool_or(is_reloaded) AS is_reloaded
    FROM (
        SELECT trans_num, false AS is_reloaded FROM raw_transactions
        UNION ALL SELECT trans_num, true FROM ingest_transactions
    )
    GROUP BY trans_num
)
SELECT count(*) AS fact_row_count, count(*) FILTER (is_reloaded) AS staging_row_count,
       count(*) FILTER (NOT is_reloaded) AS difference
FROM numbers HAVING difference > 0
