-- stg_cities: reference result over the raw tables, for checking the Spark job.
WITH stg_cities AS (
  SELECT city_id, city_name, state_id FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY city_name ASC NULLS FIRST, state_id ASC NULLS FIRST) AS rn
    FROM (SELECT city_id, trim(city_name, ' ') AS city_name, state_id FROM cities)
  ) WHERE rn = 1
)
SELECT * FROM stg_cities
