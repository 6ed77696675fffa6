-- Every raw transaction, cleaned. Of two versions, the one with the greater version_no is the later.
WITH cleaned AS (
    SELECT trans_num,
           trans_date_trans_time AS transaction_at,
           CAST(trans_date_trans_time AS DATE) AS transaction_date,
           TRY_CAST(CAST(amt AS VARCHAR) AS DECIMAL(10, 2)) AS transaction_amount,
           cc_num AS card_number,
           trim(regexp_replace(merchant, '(?is)^fraud.', ''), ' ') AS merchant_name,
           lower(trim(category, ' ')) AS category,
           trim("first", ' ') AS first_name, trim("last", ' ') AS last_name,
           upper(trim(gender, ' ')) AS gender,
           trim(street, ' ') AS street, trim(city, ' ') AS city,
           upper(trim(state, ' ')) AS state, trim(zip, ' ') AS zip_code,
           lat AS latitude, long AS longitude, city_pop,
           trim(job, ' ') AS job, dob AS date_of_birth,
           merch_lat AS merchant_latitude, merch_long AS merchant_longitude,
           is_fraud, _loaded_at AS _source_loaded_at
    FROM raw_transactions
)
SELECT *, row_number() OVER (
    ORDER BY _source_loaded_at, transaction_at NULLS FIRST, transaction_amount NULLS FIRST,
             card_number NULLS FIRST, merchant_name NULLS FIRST, category NULLS FIRST,
             first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, street NULLS FIRST,
             city NULLS FIRST, state NULLS FIRST, zip_code NULLS FIRST, latitude NULLS FIRST,
             longitude NULLS FIRST, city_pop NULLS FIRST, job NULLS FIRST, date_of_birth NULLS FIRST,
             merchant_latitude NULLS FIRST, merchant_longitude NULLS FIRST, is_fraud NULLS FIRST
) AS version_no
FROM cleaned
