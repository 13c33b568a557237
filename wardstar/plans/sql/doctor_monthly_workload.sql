-- doctor_monthly_workload: reference result over the raw tables, for checking the Spark job.
WITH stg_hospital_visits AS (
  SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, room_no, admission_type, procedure_id, diagnosis FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, hospital_id ASC NULLS FIRST, insurance_provider_id ASC NULLS FIRST, room_no ASC NULLS FIRST, admission_type ASC NULLS FIRST, procedure_id ASC NULLS FIRST, diagnosis ASC NULLS FIRST) AS rn
    FROM (SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, trim(room_no, ' ') AS room_no, trim(admission_type, ' ') AS admission_type, procedure_id, trim(diagnosis, ' ') AS diagnosis FROM hospital_visits)
  ) WHERE rn = 1
),
stg_hospitals AS (
  SELECT hospital_id, hospital_name, address_id, hospital_phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY hospital_name ASC NULLS FIRST, address_id ASC NULLS FIRST, hospital_phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT hospital_id, trim(hospital_name, ' ') AS hospital_name, address_id, trim(hospital_phone_no, ' ') AS hospital_phone_no FROM hospitals)
  ) WHERE rn = 1
),
stg_insurance_providers AS (
  SELECT insurance_provider_id, provider_name, plan_type, phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY insurance_provider_id ORDER BY provider_name ASC NULLS FIRST, plan_type ASC NULLS FIRST, phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT insurance_provider_id, trim(provider_name, ' ') AS provider_name, trim(plan_type, ' ') AS plan_type, trim(phone_no, ' ') AS phone_no FROM insurance_providers)
  ) WHERE rn = 1
),
stg_procedures AS (
  SELECT procedure_id, procedure_name, medical_category, procedure_charge FROM (
    SELECT *, row_number() OVER (PARTITION BY procedure_id ORDER BY procedure_name ASC NULLS FIRST, medical_category ASC NULLS FIRST, procedure_charge ASC NULLS FIRST) AS rn
    FROM (SELECT procedure_id, trim(procedure_name, ' ') AS procedure_name, trim(medical_category, ' ') AS medical_category, procedure_charge FROM procedures)
  ) WHERE rn = 1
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
stg_prescriptions AS (
  SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, dosage, frequency, prescribed_date, refill_allowed, refill_count FROM (
    SELECT *, row_number() OVER (PARTITION BY prescription_id ORDER BY patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, medication_id ASC NULLS FIRST, quantity ASC NULLS FIRST, dosage ASC NULLS FIRST, frequency ASC NULLS FIRST, prescribed_date ASC NULLS FIRST, refill_allowed ASC NULLS FIRST, refill_count ASC NULLS FIRST) AS rn
    FROM (SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, trim(dosage, ' ') AS dosage, trim(frequency, ' ') AS frequency, prescribed_date, refill_allowed, refill_count FROM prescriptions)
  ) WHERE rn = 1
),
stg_medications AS (
  SELECT medication_id, medication_name, pharma_company, category, medication_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY medication_name ASC NULLS FIRST, pharma_company ASC NULLS FIRST, category ASC NULLS FIRST, medication_cost ASC NULLS FIRST) AS rn
    FROM (SELECT medication_id, trim(medication_name, ' ') AS medication_name, trim(pharma_company, ' ') AS pharma_company, trim(category, ' ') AS category, medication_cost FROM medications)
  ) WHERE rn = 1
),
fact_prescription AS (
  SELECT r.prescription_id, r.patient_id, r.doctor_id, r.medication_id, CAST(year(r.prescribed_date) * 10000 + month(r.prescribed_date) * 100 + day(r.prescribed_date) AS INTEGER) AS prescribed_date,
    r.quantity, r.dosage, r.frequency, m.medication_cost, CAST(r.quantity * m.medication_cost AS DECIMAL(12,2)) AS total_cost,
    r.refill_allowed, r.refill_count
  FROM stg_prescriptions r LEFT JOIN stg_medications m ON r.medication_id = m.medication_id
),
v AS (SELECT doctor_id, admission_date // 100 AS ym, count(*) AS visits, count(DISTINCT patient_id) AS patients
      FROM fact_hospital_visit WHERE doctor_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT doctor_id, prescribed_date // 100 AS ym, count(*) AS prescriptions
      FROM fact_prescription WHERE doctor_id IS NOT NULL AND prescribed_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(v.doctor_id, r.doctor_id) AS doctor_id, CAST(coalesce(v.ym, r.ym) // 100 AS INTEGER) AS year,
  CAST(coalesce(v.ym, r.ym) % 100 AS INTEGER) AS month, CAST(coalesce(v.visits, 0) AS BIGINT) AS visits,
  CAST(coalesce(v.patients, 0) AS BIGINT) AS patients, CAST(coalesce(r.prescriptions, 0) AS BIGINT) AS prescriptions
FROM v FULL OUTER JOIN r ON v.doctor_id = r.doctor_id AND v.ym = r.ym
