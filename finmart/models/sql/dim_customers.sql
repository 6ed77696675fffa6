-- uses: stg_transactions
SELECT md5(coalesce(CAST(card_number AS VARCHAR), '_null_')) AS customer_key, card_number,
       first_name, last_name, first_name || ' ' || last_name AS full_name, gender,
       street, city, state, zip_code, latitude, longitude, city_pop, job, date_of_birth,
       coalesce(['18-24', '25-34', '35-44', '45-54', '55-64', '65+'][
           1 + list_sum([CAST(2025 - year(date_of_birth) >= age AS INT) FOR age IN [25, 35, 45, 55, 65]])::INT
       ], 'Unknown') AS age_group
FROM (
    SELECT DISTINCT ON (card_number) * FROM stg_transactions
    ORDER BY _source_loaded_at DESC, transaction_at DESC NULLS LAST, trans_num DESC NULLS LAST
)
UNION ALL BY NAME
SELECT '-1' AS customer_key, 'Unknown' AS first_name, 'Customer' AS last_name,
       'Unknown Customer' AS full_name, 'U' AS gender, 'Unknown' AS age_group
