-- uses: csv_fields
WITH columns AS (
    SELECT ['trans_date_trans_time', 'cc_num', 'merchant', 'category', 'amt', 'first', 'last', 'gender',
            'street', 'city', 'state', 'zip', 'lat', 'long', 'city_pop', 'job', 'dob', 'trans_num',
            'unix_time', 'merch_lat', 'merch_long', 'is_fraud'] AS wanted
), records AS (
    SELECT file_name, is_named, selected,
           [if(field IN ('', 'NULL', 'null', 'None'), NULL, field) FOR field IN fields] AS texts,
           map(wanted, [texts[list_position(names, name)] FOR name IN wanted]) AS r
    FROM csv_fields, columns
    WHERE NOT is_header AND NOT is_blank
)
SELECT file_name, is_named, selected,
       try_strptime(regexp_replace(r['trans_date_trans_time'], '\.\d*$', ''), '%Y-%m-%d %H:%M:%S')
           AS trans_date_trans_time,
       TRY_CAST(r['cc_num'] AS DECIMAL(20, 0)) AS cc_num,
       r['merchant'] AS merchant, r['category'] AS category,
       nullif(TRY_CAST(r['amt'] AS DOUBLE), 'NaN') AS amt,
       r['first'] AS "first", r['last'] AS "last", r['gender'] AS gender,
       r['street'] AS street, r['city'] AS city, r['state'] AS state, r['zip'] AS zip,
       nullif(TRY_CAST(r['lat'] AS DOUBLE), 'NaN') AS lat,
       nullif(TRY_CAST(r['long'] AS DOUBLE), 'NaN') AS long,
       TRY_CAST(r['city_pop'] AS BIGINT) AS city_pop, r['job'] AS job,
       CAST(try_strptime(r['dob'], '%Y-%m-%d') AS DATE) AS dob, r['trans_num'] AS trans_num,
       TRY_CAST(r['unix_time'] AS BIGINT) AS unix_time,
       nullif(TRY_CAST(r['merch_lat'] AS DOUBLE), 'NaN') AS merch_lat,
       nullif(TRY_CAST(r['merch_long'] AS DOUBLE), 'NaN') AS merch_long,
       TRY_CAST(r['is_fraud'] AS INT) AS is_fraud
FROM records
