-- dim_doctor: reference result over the raw tables, for checking the Spark job.
WITH stg_doctors AS (
  SELECT doctor_id, first_name, last_name, hospital_affi, specialty, doc_phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, hospital_affi ASC NULLS FIRST, specialty ASC NULLS FIRST, doc_phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT doctor_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, hospital_affi, trim(specialty, ' ') AS specialty, trim(doc_phone_no, ' ') AS doc_phone_no FROM doctors)
  ) WHERE rn = 1
),
stg_hospitals AS (
  SELECT hospital_id, hospital_name, address_id, hospital_phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY hospital_name ASC NULLS FIRST, address_id ASC NULLS FIRST, hospital_phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT hospital_id, trim(hospital_name, ' ') AS hospital_name, address_id, trim(hospital_phone_no, ' ') AS hospital_phone_no FROM hospitals)
  ) WHERE rn = 1
),
stg_addresses AS (
  SELECT address_id, street_address, city_id, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY street_address ASC NULLS FIRST, city_id ASC NULLS FIRST, zip ASC NULLS FIRST) AS rn
    FROM (SELECT address_id, trim(street_address, ' ') AS street_address, city_id, trim(zip, ' ') AS zip FROM addresses)
  ) WHERE rn = 1
),
stg_cities AS (
  SELECT city_id, city_name, state_id FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY city_name ASC NULLS FIRST, state_id ASC NULLS FIRST) AS rn
    FROM (SELECT city_id, trim(city_name, ' ') AS city_name, state_id FROM cities)
  ) WHERE rn = 1
),
stg_states AS (
  SELECT state_id, state_name, state_abbr FROM (
    SELECT *, row_number() OVER (PARTITION BY state_id ORDER BY state_name ASC NULLS FIRST, state_abbr ASC NULLS FIRST) AS rn
    FROM (SELECT state_id, trim(state_name, ' ') AS state_name, upper(trim(state_abbr, ' ')) AS state_abbr FROM (SELECT state_id, state_name, state_abbr FROM cities WHERE state_id IS NOT NULL))
  ) WHERE rn = 1
),
dim_doctor AS (
  SELECT d.doctor_id, d.first_name, d.last_name, d.specialty, d.doc_phone_no, h.hospital_name AS hospital_affi,
    s.state_name AS hospital_state, c.city_name AS hospital_city, a.zip AS hospital_zip, h.hospital_phone_no
  FROM stg_doctors d LEFT JOIN stg_hospitals h ON d.hospital_affi = h.hospital_id
  LEFT JOIN stg_addresses a ON h.address_id = a.address_id LEFT JOIN stg_cities c ON a.city_id = c.city_id
  LEFT JOIN stg_states s ON c.state_id = s.state_id
)
SELECT * FROM dim_doctor
