WITH cells AS (
    SELECT 'raw_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_prices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_prices) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_rates', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_rates) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(copies) / count(*) AS top_value_share
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
GROUP BY table_name, column_name
