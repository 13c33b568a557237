-- data_quality_suite: reference result over the raw tables, for checking the Spark job.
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
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS julian_day, d AS actual_dt, strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_abbrev,
    CAST(dayofyear(d) AS INTEGER) AS day_in_year, CAST(day(d) AS INTEGER) AS day_in_month, CAST(isodow(d) AS INTEGER) AS day_in_week,
    strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_abbrev, CAST(month(d) AS INTEGER) AS month_num,
    strftime(d, '%Y') AS year_name, CAST(year(d) AS INTEGER) AS year_num, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT CAST(ts AS DATE) AS d FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2029-12-31', INTERVAL 1 DAY) t(ts))
),
dim_medication AS (SELECT medication_id, medication_name, pharma_company, category FROM stg_medications),
dim_procedure AS (SELECT procedure_id, procedure_name, medical_category FROM stg_procedures),
dim_doctor AS (
  SELECT d.doctor_id, d.first_name, d.last_name, d.specialty, d.doc_phone_no, h.hospital_name AS hospital_affi,
    s.state_name AS hospital_state, c.city_name AS hospital_city, a.zip AS hospital_zip, h.hospital_phone_no
  FROM stg_doctors d LEFT JOIN stg_hospitals h ON d.hospital_affi = h.hospital_id
  LEFT JOIN stg_addresses a ON h.address_id = a.address_id LEFT JOIN stg_cities c ON a.city_id = c.city_id
  LEFT JOIN stg_states s ON c.state_id = s.state_id
),
policies AS (
  SELECT patient_id,
    max(CASE WHEN rk = 1 THEN provider_name END) AS primary_insur_prov, max(CASE WHEN rk = 1 THEN plan_type END) AS primary_plan_type,
    max(CASE WHEN rk = 2 THEN provider_name END) AS secondary_insur_prov, max(CASE WHEN rk = 2 THEN plan_type END) AS secondary_plan_type
  FROM (SELECT pi.patient_id, ip.provider_name, ip.plan_type,
          row_number() OVER (PARTITION BY pi.patient_id ORDER BY pi.insurance_provider_id) AS rk
        FROM stg_patient_insurance pi JOIN stg_insurance_providers ip ON pi.insurance_provider_id = ip.insurance_provider_id
        WHERE pi.patient_id IS NOT NULL)
  WHERE rk <= 2 GROUP BY patient_id
),
dim_patient AS (
  SELECT p.patient_id, first_name, last_name, dob, CASE WHEN dob IS NULL THEN NULL WHEN dob <= current_date THEN CAST(year(current_date) - year(dob) - CASE WHEN strftime(current_date, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS INTEGER) ELSE CAST(-(year(dob) - year(current_date) - CASE WHEN strftime(dob, '%m%d') < strftime(current_date, '%m%d') THEN 1 ELSE 0 END) AS INTEGER) END AS age, CASE WHEN CASE WHEN dob IS NULL THEN NULL WHEN dob <= current_date THEN CAST(year(current_date) - year(dob) - CASE WHEN strftime(current_date, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS INTEGER) ELSE CAST(-(year(dob) - year(current_date) - CASE WHEN strftime(dob, '%m%d') < strftime(current_date, '%m%d') THEN 1 ELSE 0 END) AS INTEGER) END < 18 THEN 'Under 18' WHEN CASE WHEN dob IS NULL THEN NULL WHEN dob <= current_date THEN CAST(year(current_date) - year(dob) - CASE WHEN strftime(current_date, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS INTEGER) ELSE CAST(-(year(dob) - year(current_date) - CASE WHEN strftime(dob, '%m%d') < strftime(current_date, '%m%d') THEN 1 ELSE 0 END) AS INTEGER) END BETWEEN 18 AND 34 THEN '18-34' WHEN CASE WHEN dob IS NULL THEN NULL WHEN dob <= current_date THEN CAST(year(current_date) - year(dob) - CASE WHEN strftime(current_date, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS INTEGER) ELSE CAST(-(year(dob) - year(current_date) - CASE WHEN strftime(dob, '%m%d') < strftime(current_date, '%m%d') THEN 1 ELSE 0 END) AS INTEGER) END BETWEEN 35 AND 54 THEN '35-54' WHEN CASE WHEN dob IS NULL THEN NULL WHEN dob <= current_date THEN CAST(year(current_date) - year(dob) - CASE WHEN strftime(current_date, '%m%d') < strftime(dob, '%m%d') THEN 1 ELSE 0 END AS INTEGER) ELSE CAST(-(year(dob) - year(current_date) - CASE WHEN strftime(dob, '%m%d') < strftime(current_date, '%m%d') THEN 1 ELSE 0 END) AS INTEGER) END BETWEEN 55 AND 74 THEN '55-74' ELSE '75+' END AS age_group, sex,
    CAST(NULL AS VARCHAR) AS patient_phone_no, blood_type, primary_insur_prov, primary_plan_type, secondary_insur_prov, secondary_plan_type
  FROM stg_patients p LEFT JOIN policies q ON p.patient_id = q.patient_id
),
fact_prescription AS (
  SELECT r.prescription_id, r.patient_id, r.doctor_id, r.medication_id, CAST(year(r.prescribed_date) * 10000 + month(r.prescribed_date) * 100 + day(r.prescribed_date) AS INTEGER) AS prescribed_date,
    r.quantity, r.dosage, r.frequency, m.medication_cost, CAST(r.quantity * m.medication_cost AS DECIMAL(12,2)) AS total_cost,
    r.refill_allowed, r.refill_count
  FROM stg_prescriptions r LEFT JOIN stg_medications m ON r.medication_id = m.medication_id
),
fact_hospital_visit AS (
  SELECT v.visit_id, CAST(year(v.admission_date) * 10000 + month(v.admission_date) * 100 + day(v.admission_date) AS INTEGER) AS admission_date, CAST(year(v.discharge_date) * 10000 + month(v.discharge_date) * 100 + day(v.discharge_date) AS INTEGER) AS discharge_date,
    v.patient_id, v.doctor_id, h.hospital_name AS hospital, i.provider_name AS insurance_provider, v.room_no, v.admission_type,
    v.diagnosis, v.procedure_id, p.procedure_charge, CAST(NULL AS DECIMAL(12,2)) AS room_charge, CAST(NULL AS DECIMAL(12,2)) AS misc_charge,
    CAST(coalesce(p.procedure_charge, 0) AS DECIMAL(12,2)) AS billing_amount,
    CAST(v.discharge_date - v.admission_date AS INTEGER) AS length_of_stay
  FROM stg_hospital_visits v LEFT JOIN stg_hospitals h ON v.hospital_id = h.hospital_id
  LEFT JOIN stg_insurance_providers i ON v.insurance_provider_id = i.insurance_provider_id
  LEFT JOIN stg_procedures p ON v.procedure_id = p.procedure_id
),
results AS (
SELECT 'stg_states' AS model, 'state_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT state_id FROM stg_states WHERE state_id IS NOT NULL GROUP BY state_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_states', 'state_id', 'not_null', CAST(count(*) FILTER (WHERE state_id IS NULL) AS BIGINT) FROM stg_states
UNION ALL
SELECT 'stg_cities' AS model, 'city_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT city_id FROM stg_cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_cities', 'city_id', 'not_null', CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) FROM stg_cities
UNION ALL
SELECT 'stg_addresses' AS model, 'address_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT address_id FROM stg_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_addresses', 'address_id', 'not_null', CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) FROM stg_addresses
UNION ALL
SELECT 'stg_hospitals' AS model, 'hospital_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL GROUP BY hospital_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_hospitals', 'hospital_id', 'not_null', CAST(count(*) FILTER (WHERE hospital_id IS NULL) AS BIGINT) FROM stg_hospitals
UNION ALL
SELECT 'stg_doctors' AS model, 'doctor_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_doctors', 'doctor_id', 'not_null', CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) FROM stg_doctors
UNION ALL
SELECT 'stg_medications' AS model, 'medication_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT medication_id FROM stg_medications WHERE medication_id IS NOT NULL GROUP BY medication_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_medications', 'medication_id', 'not_null', CAST(count(*) FILTER (WHERE medication_id IS NULL) AS BIGINT) FROM stg_medications
UNION ALL
SELECT 'stg_procedures' AS model, 'procedure_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT procedure_id FROM stg_procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_procedures', 'procedure_id', 'not_null', CAST(count(*) FILTER (WHERE procedure_id IS NULL) AS BIGINT) FROM stg_procedures
UNION ALL
SELECT 'stg_insurance_providers' AS model, 'insurance_provider_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT insurance_provider_id FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL GROUP BY insurance_provider_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_insurance_providers', 'insurance_provider_id', 'not_null', CAST(count(*) FILTER (WHERE insurance_provider_id IS NULL) AS BIGINT) FROM stg_insurance_providers
UNION ALL
SELECT 'stg_patients' AS model, 'patient_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_patients', 'patient_id', 'not_null', CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) FROM stg_patients
UNION ALL
SELECT 'stg_prescriptions' AS model, 'prescription_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT prescription_id FROM stg_prescriptions WHERE prescription_id IS NOT NULL GROUP BY prescription_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_prescriptions', 'prescription_id', 'not_null', CAST(count(*) FILTER (WHERE prescription_id IS NULL) AS BIGINT) FROM stg_prescriptions
UNION ALL
SELECT 'stg_hospital_visits' AS model, 'visit_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT visit_id FROM stg_hospital_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_hospital_visits', 'visit_id', 'not_null', CAST(count(*) FILTER (WHERE visit_id IS NULL) AS BIGINT) FROM stg_hospital_visits
UNION ALL
SELECT 'dim_date' AS model, 'julian_day' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT julian_day FROM dim_date WHERE julian_day IS NOT NULL GROUP BY julian_day HAVING count(*) > 1)
UNION ALL
SELECT 'dim_date', 'julian_day', 'not_null', CAST(count(*) FILTER (WHERE julian_day IS NULL) AS BIGINT) FROM dim_date
UNION ALL
SELECT 'dim_medication' AS model, 'medication_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT medication_id FROM dim_medication WHERE medication_id IS NOT NULL GROUP BY medication_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_medication', 'medication_id', 'not_null', CAST(count(*) FILTER (WHERE medication_id IS NULL) AS BIGINT) FROM dim_medication
UNION ALL
SELECT 'dim_procedure' AS model, 'procedure_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT procedure_id FROM dim_procedure WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_procedure', 'procedure_id', 'not_null', CAST(count(*) FILTER (WHERE procedure_id IS NULL) AS BIGINT) FROM dim_procedure
UNION ALL
SELECT 'dim_doctor' AS model, 'doctor_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT doctor_id FROM dim_doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_doctor', 'doctor_id', 'not_null', CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) FROM dim_doctor
UNION ALL
SELECT 'dim_patient' AS model, 'patient_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT patient_id FROM dim_patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_patient', 'patient_id', 'not_null', CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) FROM dim_patient
UNION ALL
SELECT 'fact_prescription' AS model, 'prescription_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT prescription_id FROM fact_prescription WHERE prescription_id IS NOT NULL GROUP BY prescription_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_prescription', 'prescription_id', 'not_null', CAST(count(*) FILTER (WHERE prescription_id IS NULL) AS BIGINT) FROM fact_prescription
UNION ALL
SELECT 'fact_hospital_visit' AS model, 'visit_id' AS column_name, 'unique' AS test_type, CAST(count(*) AS BIGINT) AS failures
  FROM (SELECT visit_id FROM fact_hospital_visit WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_hospital_visit', 'visit_id', 'not_null', CAST(count(*) FILTER (WHERE visit_id IS NULL) AS BIGINT) FROM fact_hospital_visit
UNION ALL
SELECT 'stg_cities', 'state_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_cities
  WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM stg_states WHERE state_id IS NOT NULL)
UNION ALL
SELECT 'stg_addresses', 'city_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_addresses
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM stg_cities WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'stg_hospitals', 'address_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_hospitals
  WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM stg_addresses WHERE address_id IS NOT NULL)
UNION ALL
SELECT 'stg_doctors', 'hospital_affi', 'relationships', CAST(count(*) AS BIGINT) FROM stg_doctors
  WHERE hospital_affi IS NOT NULL AND hospital_affi NOT IN (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'stg_patient_insurance', 'patient_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_patient_insurance
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'stg_patient_insurance', 'insurance_provider_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_patient_insurance
  WHERE insurance_provider_id IS NOT NULL AND insurance_provider_id NOT IN (SELECT insurance_provider_id FROM stg_insurance_providers WHERE insurance_provider_id IS NOT NULL)
UNION ALL
SELECT 'stg_prescriptions', 'patient_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_prescriptions
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'stg_prescriptions', 'doctor_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_prescriptions
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'stg_prescriptions', 'medication_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_prescriptions
  WHERE medication_id IS NOT NULL AND medication_id NOT IN (SELECT medication_id FROM stg_medications WHERE medication_id IS NOT NULL)
UNION ALL
SELECT 'stg_hospital_visits', 'patient_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'stg_hospital_visits', 'doctor_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM stg_doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'stg_hospital_visits', 'hospital_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM stg_hospitals WHERE hospital_id IS NOT NULL)
UNION ALL
SELECT 'stg_hospital_visits', 'procedure_id', 'relationships', CAST(count(*) AS BIGINT) FROM stg_hospital_visits
  WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM stg_procedures WHERE procedure_id IS NOT NULL)
UNION ALL
SELECT 'fact_prescription', 'patient_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_prescription
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patient WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'fact_prescription', 'doctor_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_prescription
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'fact_prescription', 'medication_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_prescription
  WHERE medication_id IS NOT NULL AND medication_id NOT IN (SELECT medication_id FROM dim_medication WHERE medication_id IS NOT NULL)
UNION ALL
SELECT 'fact_prescription', 'prescribed_date', 'relationships', CAST(count(*) AS BIGINT) FROM fact_prescription
  WHERE prescribed_date IS NOT NULL AND prescribed_date NOT IN (SELECT julian_day FROM dim_date WHERE julian_day IS NOT NULL)
UNION ALL
SELECT 'fact_hospital_visit', 'patient_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_hospital_visit
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patient WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'fact_hospital_visit', 'doctor_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_hospital_visit
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT 'fact_hospital_visit', 'procedure_id', 'relationships', CAST(count(*) AS BIGINT) FROM fact_hospital_visit
  WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM dim_procedure WHERE procedure_id IS NOT NULL)
UNION ALL
SELECT 'fact_hospital_visit', 'admission_date', 'relationships', CAST(count(*) AS BIGINT) FROM fact_hospital_visit
  WHERE admission_date IS NOT NULL AND admission_date NOT IN (SELECT julian_day FROM dim_date WHERE julian_day IS NOT NULL)
UNION ALL
SELECT 'fact_hospital_visit', 'discharge_date', 'relationships', CAST(count(*) AS BIGINT) FROM fact_hospital_visit
  WHERE discharge_date IS NOT NULL AND discharge_date NOT IN (SELECT julian_day FROM dim_date WHERE julian_day IS NOT NULL)
UNION ALL
SELECT 'stg_patients', 'sex', 'accepted_values', CAST(count(DISTINCT sex) AS BIGINT) FROM stg_patients
  WHERE sex IS NOT NULL AND sex NOT IN ('M', 'F')
UNION ALL
SELECT 'dim_patient', 'age_group', 'accepted_values', CAST(count(DISTINCT age_group) AS BIGINT) FROM dim_patient
  WHERE age_group IS NOT NULL AND age_group NOT IN ('Under 18', '18-34', '35-54', '55-74', '75+')
)
SELECT model, column_name, test_type, failures, failures = 0 AS passed FROM results
