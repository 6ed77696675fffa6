-- uses: stg_transactions
WITH RECURSIVE edges AS (
    SELECT DISTINCT card_number, merchant_name,
           max(if(is_fraud = 1, 1e0, 0e0)) OVER (PARTITION BY card_number) AS flag
    FROM stg_transactions WHERE card_number IS NOT NULL AND merchant_name IS NOT NULL
), scores AS (
    SELECT 1 AS iteration, merchant_name, count(*) AS card_count, avg(flag) AS risk_score
    FROM edges GROUP BY merchant_name
    UNION ALL
    SELECT iteration + 1, merchant_name, count(*), avg(card_score)
    FROM (
        SELECT iteration, merchant_name,
               flag / 2 + avg(risk_score) OVER (PARTITION BY card_number) / 2 AS card_score
        FROM scores JOIN edges USING (merchant_name) WHERE iteration < 10
    )
    GROUP BY iteration, merchant_name
)
SELECT merchant_name, card_count, risk_score FROM scores WHERE iteration = 10
