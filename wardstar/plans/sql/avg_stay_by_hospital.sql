-- avg_stay_by_hospital: reference result over the raw tables, for checking the Spark job.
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
)
SELECT hospital, CAST(count(*) AS BIGINT) AS total_visits,
  CAST(CASE WHEN count(length_of_stay) IS NULL OR count(length_of_stay) = 0 OR sum(length_of_stay) * 10 IS NULL THEN NULL ELSE CAST(sign(CAST(sum(length_of_stay) * 10 AS HUGEINT)) * ((2 * abs(CAST(sum(length_of_stay) * 10 AS HUGEINT)) + count(length_of_stay)) // (2 * count(length_of_stay))) AS DECIMAL(38,0)) / 10 END AS DECIMAL(10,1)) AS avg_length_of_stay_days
FROM fact_hospital_visit GROUP BY hospital
ORDER BY avg_length_of_stay_days DESC NULLS FIRST, hospital
