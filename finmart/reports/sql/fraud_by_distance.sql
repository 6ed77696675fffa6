-- uses: stg_transactions
WITH distances AS (
    SELECT *, CASE WHEN latitude BETWEEN -90 AND 90 AND merchant_latitude BETWEEN -90 AND 90
                    AND longitude BETWEEN -180 AND 180 AND merchant_longitude BETWEEN -180 AND 180
        THEN 6371 * acos(greatest(-1, least(1,
            sin(radians(latitude)) * sin(radians(merchant_latitude))
            + cos(radians(latitude)) * cos(radians(merchant_latitude))
              * cos(radians(longitude - merchant_longitude))))) END AS km
    FROM stg_transactions
)
SELECT CASE WHEN km >= 1000 THEN '1000+' WHEN km >= 200 THEN '200-1000' WHEN km >= 50 THEN '50-200'
            WHEN km >= 10 THEN '10-50' WHEN km >= 0 THEN '0-10' ELSE 'unknown' END AS distance_band,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / transaction_count AS fraud_rate
FROM distances GROUP BY distance_band
