SELECT md5(CAST(d AS VARCHAR)) AS date_key, d AS date_day,
       CAST(isodow(d) - 1 AS INT) AS day_of_week, strftime(d, '%a') AS day_of_week_name,
       CAST(strftime(d, '%d') AS INT) AS day_of_month, CAST(strftime(d, '%j') AS INT) AS day_of_year,
       CAST(strftime(d, '%V') AS INT) AS week_of_year,
       CAST(strftime(d, '%m') AS INT) AS month_number, strftime(d, '%b') AS month_name,
       CAST(quarter(d) AS INT) AS quarter_number, CAST(year(d) AS INT) AS year_number,
       isodow(d) > 5 AS is_weekend,
       month(d - 1) <> month(d) AS is_month_start, month(d + 1) <> month(d) AS is_month_end,
       year(d - 1) <> year(d) AS is_year_start, year(d + 1) <> year(d) AS is_year_end,
       isodow(d) <= 5 AS is_trading_day
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2026-12-31', INTERVAL 1 DAY))
