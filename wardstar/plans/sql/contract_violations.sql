-- contract_violations: reference result over the raw tables, for checking the Spark job.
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
),
rules AS (
SELECT 'states' AS table_name, 'state_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE state_id IS NULL) AS BIGINT) AS violating_rows FROM stg_states
UNION ALL
SELECT 'states', 'state_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_states WHERE state_id IS NOT NULL GROUP BY state_id HAVING count(*) > 1)
UNION ALL
SELECT 'states', 'state_name', 'width', CAST(count(*) FILTER (WHERE length(state_name) > 100) AS BIGINT) FROM stg_states
UNION ALL
SELECT 'states', 'state_abbr', 'width', CAST(count(*) FILTER (WHERE length(state_abbr) > 2) AS BIGINT) FROM stg_states
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS violating_rows FROM stg_cities
UNION ALL
SELECT 'cities', 'city_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1)
UNION ALL
SELECT 'cities', 'city_name', 'width', CAST(count(*) FILTER (WHERE length(city_name) > 100) AS BIGINT) FROM stg_cities
UNION ALL
SELECT 'addresses' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) AS violating_rows FROM stg_addresses
UNION ALL
SELECT 'addresses', 'address_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1)
UNION ALL
SELECT 'addresses', 'street_address', 'width', CAST(count(*) FILTER (WHERE length(street_address) > 200) AS BIGINT) FROM stg_addresses
UNION ALL
SELECT 'addresses', 'zip', 'width', CAST(count(*) FILTER (WHERE length(zip) > 10) AS BIGINT) FROM stg_addresses
UNION ALL
SELECT 'hospitals' AS table_name, 'hospital_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE hospital_id IS NULL) AS BIGINT) AS violating_rows FROM stg_hospitals
UNION ALL
SELECT 'hospitals', 'hospital_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_hospitals WHERE hospital_id IS NOT NULL GROUP BY hospital_id HAVING count(*) > 1)
UNION ALL
SELECT 'hospitals', 'hospital_name', 'width', CAST(count(*) FILTER (WHERE length(hospital_name) > 200) AS BIGINT) FROM stg_hospitals
UNION ALL
SELECT 'hospitals', 'hospital_phone_no', 'width', CAST(count(*) FILTER (WHERE length(hospital_phone_no) > 50) AS BIGINT) FROM stg_hospitals
UNION ALL
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS violating_rows FROM stg_doctors
UNION ALL
SELECT 'doctors', 'doctor_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)
UNION ALL
SELECT 'doctors', 'first_name', 'width', CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) FROM stg_doctors
UNION ALL
SELECT 'doctors', 'last_name', 'width', CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) FROM stg_doctors
UNION ALL
SELECT 'doctors', 'specialty', 'width', CAST(count(*) FILTER (WHERE length(specialty) > 100) AS BIGINT) FROM stg_doctors
UNION ALL
SELECT 'doctors', 'doc_phone_no', 'width', CAST(count(*) FILTER (WHERE length(doc_phone_no) > 50) AS BIGINT) FROM stg_doctors
UNION ALL
SELECT 'medications' AS table_name, 'medication_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE medication_id IS NULL) AS BIGINT) AS violating_rows FROM stg_medications
UNION ALL
SELECT 'medications', 'medication_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_medications WHERE medication_id IS NOT NULL GROUP BY medication_id HAVING count(*) > 1)
UNION ALL
SELECT 'medications', 'medication_name', 'width', CAST(count(*) FILTER (WHERE length(medication_name) > 200) AS BIGINT) FROM stg_medications
UNION ALL
SELECT 'medications', 'pharma_company', 'width', CAST(count(*) FILTER (WHERE length(pharma_company) > 200) AS BIGINT) FROM stg_medications
UNION ALL
SELECT 'medications', 'category', 'width', CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) FROM stg_medications
UNION ALL
SELECT 'medications', 'medication_cost', 'precision', CAST(count(*) FILTER (WHERE abs(medication_cost) >= 10000000000) AS BIGINT) FROM stg_medications
UNION ALL
SELECT 'procedures' AS table_name, 'procedure_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE procedure_id IS NULL) AS BIGINT) AS violating_rows FROM stg_procedures
UNION ALL
SELECT 'procedures', 'procedure_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)
UNION ALL
SELECT 'procedures', 'procedure_name', 'width', CAST(count(*) FILTER (WHERE length(procedure_name) > 200) AS BIGINT) FROM stg_procedures
UNION ALL
SELECT 'procedures', 'medical_category', 'width', CAST(count(*) FILTER (WHERE length(medical_category) > 100) AS BIGINT) FROM stg_procedures
UNION ALL
SELECT 'procedures', 'procedure_charge', 'precision', CAST(count(*) FILTER (WHERE abs(procedure_charge) >= 10000000000) AS BIGINT) FROM stg_procedures
UNION ALL
SELECT 'insurance_providers' AS table_name, 'insurance_provider_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE insurance_provider_id IS NULL) AS BIGINT) AS violating_rows FROM stg_insurance_providers
UNION ALL
SELECT 'insurance_providers', 'insurance_provider_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL GROUP BY insurance_provider_id HAVING count(*) > 1)
UNION ALL
SELECT 'insurance_providers', 'provider_name', 'width', CAST(count(*) FILTER (WHERE length(provider_name) > 200) AS BIGINT) FROM stg_insurance_providers
UNION ALL
SELECT 'insurance_providers', 'plan_type', 'width', CAST(count(*) FILTER (WHERE length(plan_type) > 100) AS BIGINT) FROM stg_insurance_providers
UNION ALL
SELECT 'insurance_providers', 'phone_no', 'width', CAST(count(*) FILTER (WHERE length(phone_no) > 50) AS BIGINT) FROM stg_insurance_providers
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violating_rows FROM stg_patients
UNION ALL
SELECT 'patients', 'patient_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)
UNION ALL
SELECT 'patients', 'first_name', 'width', CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) FROM stg_patients
UNION ALL
SELECT 'patients', 'last_name', 'width', CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) FROM stg_patients
UNION ALL
SELECT 'patients', 'sex', 'width', CAST(count(*) FILTER (WHERE length(sex) > 10) AS BIGINT) FROM stg_patients
UNION ALL
SELECT 'patients', 'blood_type', 'width', CAST(count(*) FILTER (WHERE length(blood_type) > 5) AS BIGINT) FROM stg_patients
UNION ALL
SELECT 'patient_insurance' AS table_name, 'patient_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violating_rows FROM stg_patient_insurance
UNION ALL
SELECT 'patient_insurance' AS table_name, 'insurance_provider_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE insurance_provider_id IS NULL) AS BIGINT) AS violating_rows FROM stg_patient_insurance
UNION ALL
SELECT 'patient_insurance', 'patient_id|insurance_provider_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_patient_insurance WHERE patient_id IS NOT NULL AND insurance_provider_id IS NOT NULL GROUP BY patient_id, insurance_provider_id HAVING count(*) > 1)
UNION ALL
SELECT 'prescriptions' AS table_name, 'prescription_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE prescription_id IS NULL) AS BIGINT) AS violating_rows FROM stg_prescriptions
UNION ALL
SELECT 'prescriptions', 'prescription_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_prescriptions WHERE prescription_id IS NOT NULL GROUP BY prescription_id HAVING count(*) > 1)
UNION ALL
SELECT 'prescriptions', 'dosage', 'width', CAST(count(*) FILTER (WHERE length(dosage) > 100) AS BIGINT) FROM stg_prescriptions
UNION ALL
SELECT 'prescriptions', 'frequency', 'width', CAST(count(*) FILTER (WHERE length(frequency) > 100) AS BIGINT) FROM stg_prescriptions
UNION ALL
SELECT 'hospital_visits' AS table_name, 'visit_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE visit_id IS NULL) AS BIGINT) AS violating_rows FROM stg_hospital_visits
UNION ALL
SELECT 'hospital_visits', 'visit_id', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM stg_hospital_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)
UNION ALL
SELECT 'hospital_visits', 'room_no', 'width', CAST(count(*) FILTER (WHERE length(room_no) > 20) AS BIGINT) FROM stg_hospital_visits
UNION ALL
SELECT 'hospital_visits', 'admission_type', 'width', CAST(count(*) FILTER (WHERE length(admission_type) > 50) AS BIGINT) FROM stg_hospital_visits
UNION ALL
SELECT 'hospital_visits', 'diagnosis', 'width', CAST(count(*) FILTER (WHERE length(diagnosis) > 500) AS BIGINT) FROM stg_hospital_visits
UNION ALL
SELECT 'doctors', 'hospital_affi', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_doctors
  WHERE hospital_affi IS NOT NULL AND hospital_affi NOT IN (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'hospitals', 'address_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_hospitals
  WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM stg_addresses WHERE address_id IS NOT NULL)
UNION ALL
SELECT 'addresses', 'city_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_addresses
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM stg_cities WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'cities', 'state_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_cities
  WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM stg_states WHERE state_id IS NOT NULL)
UNION ALL
SELECT 'patient_insurance', 'patient_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_patient_insurance
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'patient_insurance', 'insurance_provider_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_patient_insurance
  WHERE insurance_provider_id IS NOT NULL AND insurance_provider_id NOT IN (SELECT insurance_provider_id FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL)
UNION ALL
SELECT 'prescriptions', 'patient_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_prescriptions
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'prescriptions', 'doctor_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_prescriptions
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'prescriptions', 'medication_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_prescriptions
  WHERE medication_id IS NOT NULL AND medication_id NOT IN (SELECT medication_id FROM stg_medications WHERE medication_id IS NOT NULL)
UNION ALL
SELECT 'hospital_visits', 'patient_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'hospital_visits', 'doctor_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'hospital_visits', 'hospital_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'hospital_visits', 'insurance_provider_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE insurance_provider_id IS NOT NULL AND insurance_provider_id NOT IN (SELECT insurance_provider_id FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL)
UNION ALL
SELECT 'hospital_visits', 'procedure_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM stg_procedures WHERE procedure_id IS NOT NULL)
)
SELECT * FROM rules WHERE violating_rows > 0
