-- uses: fact_transactions
WITH categories AS (
    SELECT m.category, count(*) AS transaction_count, count(DISTINCT merchant_key) AS merchant_count,
           CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount
    FROM fact_transactions JOIN dim_merchants m USING (merchant_key) GROUP BY ALL
)
SELECT CAST(row_number() OVER by_spending AS INT) AS category_rank, *
FROM categories
WINDOW by_spending AS (ORDER BY total_amount DESC NULLS LAST, category NULLS LAST)
QUALIFY category_rank <= 10
