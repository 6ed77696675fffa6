-- uses: transaction_versions
WITH staged AS (
    SELECT * FROM transaction_versions
    QUALIFY version_no = max(version_no) OVER (PARTITION BY trans_num, _source_loaded_at)
), loads AS (
    SELECT DISTINCT ON (card_number, _source_loaded_at) *,
           to_json([city, state, zip_code, job])::VARCHAR AS tracked
    FROM staged WHERE card_number IS NOT NULL
    ORDER BY transaction_at DESC NULLS LAST, trans_num DESC NULLS LAST
), changes AS (
    SELECT * FROM loads
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY card_number ORDER BY _source_loaded_at)
)
SELECT card_number, first_name, last_name, gender, street, city, state, zip_code, latitude, longitude,
       city_pop, job, date_of_birth, _source_loaded_at,
       md5(card_number || '-' || strftime(_source_loaded_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       _source_loaded_at AS updated_at, _source_loaded_at AS valid_from,
       lead(_source_loaded_at) OVER (PARTITION BY card_number ORDER BY _source_loaded_at) AS valid_to
FROM changes
