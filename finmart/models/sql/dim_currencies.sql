SELECT md5(currency_code) AS currency_key, currency_code, currency_name, region FROM currency_codes
UNION ALL VALUES ('-1', 'UNK', 'Unknown Currency', 'Unknown')
