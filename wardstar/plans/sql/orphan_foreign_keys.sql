-- orphan_foreign_keys: reference result over the raw tables, for checking the Spark job.
WITH stg_states AS (
  SELECT state_id, state_name, state_abbr FROM (
    SELECT *, row_number() OVER (PARTITION BY state_id ORDER BY state_name ASC NULLS FIRST, state_abbr ASC NULLS FIRST) AS rn
    FROM (SELECT state_id, trim(state_name, ' ') AS state_name, upper(trim(state_abbr, ' ')) AS state_abbr FROM (SELECT state_id, state_name, state_abbr FROM cities WHERE state_id IS NOT NULL))
  ) WHERE rn = 1
),
stg_cities AS (
  SELECT city_id, city_name, state_id FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY city_name ASC NULLS FIRST, state_id ASC NULLS FIRST) AS rn
    FROM (SELECT city_id, trim(city_name, ' ') AS city_name, state_id FROM cities)
  ) WHERE rn = 1
),
stg_addresses AS (
  SELECT address_id, street_address, city_id, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY street_address ASC NULLS FIRST, city_id ASC NULLS FIRST, zip ASC NULLS FIRST) AS rn
    FROM (SELECT address_id, trim(street_address, ' ') AS street_address, city_id, trim(zip, ' ') AS zip FROM addresses)
  ) WHERE rn = 1
),
stg_hospitals AS (
  SELECT hospital_id, hospital_name, address_id, hospital_phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY hospital_name ASC NULLS FIRST, address_id ASC NULLS FIRST, hospital_phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT hospital_id, trim(hospital_name, ' ') AS hospital_name, address_id, trim(hospital_phone_no, ' ') AS hospital_phone_no FROM hospitals)
  ) WHERE rn = 1
),
stg_doctors AS (
  SELECT doctor_id, first_name, last_name, hospital_affi, specialty, doc_phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, hospital_affi ASC NULLS FIRST, specialty ASC NULLS FIRST, doc_phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT doctor_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, hospital_affi, trim(specialty, ' ') AS specialty, trim(doc_phone_no, ' ') AS doc_phone_no FROM doctors)
  ) WHERE rn = 1
),
stg_medications AS (
  SELECT medication_id, medication_name, pharma_company, category, medication_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY medication_name ASC NULLS FIRST, pharma_company ASC NULLS FIRST, category ASC NULLS FIRST, medication_cost ASC NULLS FIRST) AS rn
    FROM (SELECT medication_id, trim(medication_name, ' ') AS medication_name, trim(pharma_company, ' ') AS pharma_company, trim(category, ' ') AS category, medication_cost FROM medications)
  ) WHERE rn = 1
),
stg_procedures AS (
  SELECT procedure_id, procedure_name, medical_category, procedure_charge FROM (
    SELECT *, row_number() OVER (PARTITION BY procedure_id ORDER BY procedure_name ASC NULLS FIRST, medical_category ASC NULLS FIRST, procedure_charge ASC NULLS FIRST) AS rn
    FROM (SELECT procedure_id, trim(procedure_name, ' ') AS procedure_name, trim(medical_category, ' ') AS medical_category, procedure_charge FROM procedures)
  ) WHERE rn = 1
),
stg_insurance_providers AS (
  SELECT insurance_provider_id, provider_name, plan_type, phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY insurance_provider_id ORDER BY provider_name ASC NULLS FIRST, plan_type ASC NULLS FIRST, phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT insurance_provider_id, trim(provider_name, ' ') AS provider_name, trim(plan_type, ' ') AS plan_type, trim(phone_no, ' ') AS phone_no FROM insurance_providers)
  ) WHERE rn = 1
),
stg_patients AS (
  SELECT patient_id, first_name, last_name, dob, sex, blood_type FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, dob ASC NULLS FIRST, sex ASC NULLS FIRST, blood_type ASC NULLS FIRST) AS rn
    FROM (SELECT patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, dob, upper(trim(sex, ' ')) AS sex, upper(trim(blood_type, ' ')) AS blood_type FROM patients)
  ) WHERE rn = 1
),
stg_patient_insurance AS (
  SELECT DISTINCT patient_id, insurance_provider_id FROM patient_insurance
),
stg_prescriptions AS (
  SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, dosage, frequency, prescribed_date, refill_allowed, refill_count FROM (
    SELECT *, row_number() OVER (PARTITION BY prescription_id ORDER BY patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, medication_id ASC NULLS FIRST, quantity ASC NULLS FIRST, dosage ASC NULLS FIRST, frequency ASC NULLS FIRST, prescribed_date ASC NULLS FIRST, refill_allowed ASC NULLS FIRST, refill_count ASC NULLS FIRST) AS rn
    FROM (SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, trim(dosage, ' ') AS dosage, trim(frequency, ' ') AS frequency, prescribed_date, refill_allowed, refill_count FROM prescriptions)
  ) WHERE rn = 1
),
stg_hospital_visits AS (
  SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, room_no, admission_type, procedure_id, diagnosis FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, hospital_id ASC NULLS FIRST, insurance_provider_id ASC NULLS FIRST, room_no ASC NULLS FIRST, admission_type ASC NULLS FIRST, procedure_id ASC NULLS FIRST, diagnosis ASC NULLS FIRST) AS rn
    FROM (SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, trim(room_no, ' ') AS room_no, trim(admission_type, ' ') AS admission_type, procedure_id, trim(diagnosis, ' ') AS diagnosis FROM hospital_visits)
  ) WHERE rn = 1
)
SELECT 'doctors' AS child_table, 'hospital_affi' AS fk_column, CAST(c.hospital_affi AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_doctors c WHERE c.hospital_affi IS NOT NULL AND c.hospital_affi NOT IN (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL)
GROUP BY c.hospital_affi
UNION ALL
SELECT 'hospitals' AS child_table, 'address_id' AS fk_column, CAST(c.address_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_hospitals c WHERE c.address_id IS NOT NULL AND c.address_id NOT IN (SELECT address_id FROM stg_addresses WHERE address_id IS NOT NULL)
GROUP BY c.address_id
UNION ALL
SELECT 'addresses' AS child_table, 'city_id' AS fk_column, CAST(c.city_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_addresses c WHERE c.city_id IS NOT NULL AND c.city_id NOT IN (SELECT city_id FROM stg_cities WHERE city_id IS NOT NULL)
GROUP BY c.city_id
UNION ALL
SELECT 'cities' AS child_table, 'state_id' AS fk_column, CAST(c.state_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_cities c WHERE c.state_id IS NOT NULL AND c.state_id NOT IN (SELECT state_id FROM stg_states WHERE state_id IS NOT NULL)
GROUP BY c.state_id
UNION ALL
SELECT 'patient_insurance' AS child_table, 'patient_id' AS fk_column, CAST(c.patient_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_patient_insurance c WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
GROUP BY c.patient_id
UNION ALL
SELECT 'patient_insurance' AS child_table, 'insurance_provider_id' AS fk_column, CAST(c.insurance_provider_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_patient_insurance c WHERE c.insurance_provider_id IS NOT NULL AND c.insurance_provider_id NOT IN (SELECT insurance_provider_id FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL)
GROUP BY c.insurance_provider_id
UNION ALL
SELECT 'prescriptions' AS child_table, 'patient_id' AS fk_column, CAST(c.patient_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_prescriptions c WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
GROUP BY c.patient_id
UNION ALL
SELECT 'prescriptions' AS child_table, 'doctor_id' AS fk_column, CAST(c.doctor_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_prescriptions c WHERE c.doctor_id IS NOT NULL AND c.doctor_id NOT IN (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL)
GROUP BY c.doctor_id
UNION ALL
SELECT 'prescriptions' AS child_table, 'medication_id' AS fk_column, CAST(c.medication_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_prescriptions c WHERE c.medication_id IS NOT NULL AND c.medication_id NOT IN (SELECT medication_id FROM stg_medications WHERE medication_id IS NOT NULL)
GROUP BY c.medication_id
UNION ALL
SELECT 'hospital_visits' AS child_table, 'patient_id' AS fk_column, CAST(c.patient_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_hospital_visits c WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
GROUP BY c.patient_id
UNION ALL
SELECT 'hospital_visits' AS child_table, 'doctor_id' AS fk_column, CAST(c.doctor_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_hospital_visits c WHERE c.doctor_id IS NOT NULL AND c.doctor_id NOT IN (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL)
GROUP BY c.doctor_id
UNION ALL
SELECT 'hospital_visits' AS child_table, 'hospital_id' AS fk_column, CAST(c.hospital_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_hospital_visits c WHERE c.hospital_id IS NOT NULL AND c.hospital_id NOT IN (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL)
GROUP BY c.hospital_id
UNION ALL
SELECT 'hospital_visits' AS child_table, 'insurance_provider_id' AS fk_column, CAST(c.insurance_provider_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_hospital_visits c WHERE c.insurance_provider_id IS NOT NULL AND c.insurance_provider_id NOT IN (SELECT insurance_provider_id FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL)
GROUP BY c.insurance_provider_id
UNION ALL
SELECT 'hospital_visits' AS child_table, 'procedure_id' AS fk_column, CAST(c.procedure_id AS BIGINT) AS fk_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_hospital_visits c WHERE c.procedure_id IS NOT NULL AND c.procedure_id NOT IN (SELECT procedure_id FROM stg_procedures WHERE procedure_id IS NOT NULL)
GROUP BY c.procedure_id
