-- uses: stg_transactions
SELECT md5(coalesce(merchant_name, '_null_')) AS merchant_key, *
FROM (
    SELECT DISTINCT ON (merchant_name) merchant_name, category, merchant_latitude, merchant_longitude
    FROM stg_transactions
    GROUP BY merchant_name, category, merchant_latitude, merchant_longitude
    ORDER BY count(*) DESC, category NULLS LAST, merchant_latitude NULLS LAST, merchant_longitude NULLS LAST
)
UNION ALL VALUES ('-1', 'Unknown Merchant', 'unknown', NULL, NULL)
