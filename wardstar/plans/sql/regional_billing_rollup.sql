-- regional_billing_rollup: reference result over the raw tables, for checking the Spark job.
WITH stg_hospitals AS (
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
stg_hospital_visits AS (
  SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, room_no, admission_type, procedure_id, diagnosis FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, hospital_id ASC NULLS FIRST, insurance_provider_id ASC NULLS FIRST, room_no ASC NULLS FIRST, admission_type ASC NULLS FIRST, procedure_id ASC NULLS FIRST, diagnosis ASC NULLS FIRST) AS rn
    FROM (SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, trim(room_no, ' ') AS room_no, trim(admission_type, ' ') AS admission_type, procedure_id, trim(diagnosis, ' ') AS diagnosis FROM hospital_visits)
  ) WHERE rn = 1
),
stg_procedures AS (
  SELECT procedure_id, procedure_name, medical_category, procedure_charge FROM (
    SELECT *, row_number() OVER (PARTITION BY procedure_id ORDER BY procedure_name ASC NULLS FIRST, medical_category ASC NULLS FIRST, procedure_charge ASC NULLS FIRST) AS rn
    FROM (SELECT procedure_id, trim(procedure_name, ' ') AS procedure_name, trim(medical_category, ' ') AS medical_category, procedure_charge FROM procedures)
  ) WHERE rn = 1
),
placed AS (
  SELECT s.state_id, s.state_name, c.city_id, c.city_name, h.hospital_id, h.hospital_name, v.patient_id, coalesce(p.procedure_charge, 0) AS billed
  FROM stg_hospital_visits v LEFT JOIN stg_hospitals h ON v.hospital_id = h.hospital_id
  LEFT JOIN stg_addresses a ON h.address_id = a.address_id LEFT JOIN stg_cities c ON a.city_id = c.city_id
  LEFT JOIN stg_states s ON c.state_id = s.state_id LEFT JOIN stg_procedures p ON v.procedure_id = p.procedure_id
)
SELECT 'hospital' AS level, state_id, city_id, hospital_id, max(hospital_name) AS name, count(*) AS visits,
  count(DISTINCT patient_id) AS patients, CAST(sum(billed) AS DECIMAL(22,2)) AS total_billed
FROM placed GROUP BY state_id, city_id, hospital_id
UNION ALL
SELECT 'city', state_id, city_id, NULL, max(city_name), count(*), count(DISTINCT patient_id), CAST(sum(billed) AS DECIMAL(22,2))
FROM placed GROUP BY state_id, city_id
UNION ALL
SELECT 'state', state_id, NULL, NULL, max(state_name), count(*), count(DISTINCT patient_id), CAST(sum(billed) AS DECIMAL(22,2))
FROM placed GROUP BY state_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, count(*), count(DISTINCT patient_id), CAST(coalesce(sum(billed), 0) AS DECIMAL(22,2)) FROM placed
