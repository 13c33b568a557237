-- dim_date: reference result over the raw tables, for checking the Spark job.
WITH dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS julian_day, d AS actual_dt, strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_abbrev,
    CAST(dayofyear(d) AS INTEGER) AS day_in_year, CAST(day(d) AS INTEGER) AS day_in_month, CAST(isodow(d) AS INTEGER) AS day_in_week,
    strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_abbrev, CAST(month(d) AS INTEGER) AS month_num,
    strftime(d, '%Y') AS year_name, CAST(year(d) AS INTEGER) AS year_num, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT CAST(ts AS DATE) AS d FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2029-12-31', INTERVAL 1 DAY) t(ts))
)
SELECT * FROM dim_date
