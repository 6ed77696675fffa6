-- uses: stg_transactions
WITH sales AS (
    SELECT *, radians(merchant_latitude) AS north, radians(merchant_longitude) AS east FROM stg_transactions
    WHERE card_number IS NOT NULL AND transaction_at IS NOT NULL
      AND merchant_latitude BETWEEN -90 AND 90 AND merchant_longitude BETWEEN -180 AND 180
)
SELECT trans_num, card_number, transaction_at, lag(trans_num) OVER card AS previous_trans_num,
       date_sub('second', lag(transaction_at) OVER card, transaction_at) AS seconds_apart,
       6371 * acos(greatest(-1, least(1,
           sin(north) * sin(lag(north) OVER card)
           + cos(north) * cos(lag(north) OVER card) * cos(east - lag(east) OVER card)))) AS distance_km,
       is_fraud
FROM sales
WINDOW card AS (PARTITION BY card_number ORDER BY transaction_at, trans_num NULLS FIRST)
QUALIFY distance_km >= 200 AND distance_km > seconds_apart / 3600 * 900
