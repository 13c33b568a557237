-- stg_addresses: reference result over the raw tables, for checking the Spark job.
WITH stg_addresses AS (
  SELECT address_id, street_address, city_id, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY street_address ASC NULLS FIRST, city_id ASC NULLS FIRST, zip ASC NULLS FIRST) AS rn
    FROM (SELECT address_id, trim(street_address, ' ') AS street_address, city_id, trim(zip, ' ') AS zip FROM addresses)
  ) WHERE rn = 1
)
SELECT * FROM stg_addresses
