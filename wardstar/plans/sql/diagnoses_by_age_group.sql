-- diagnoses_by_age_group: reference result over the raw tables, for checking the Spark job.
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
stg_patients AS (
  SELECT patient_id, first_name, last_name, dob, sex, blood_type FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, dob ASC NULLS FIRST, sex ASC NULLS FIRST, blood_type ASC NULLS FIRST) AS rn
    FROM (SELECT patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, dob, upper(trim(sex, ' ')) AS sex, upper(trim(blood_type, ' ')) AS blood_type FROM patients)
  ) WHERE rn = 1
),
stg_patient_insurance AS (
  SELECT DISTINCT patient_id, insurance_provider_id FROM patient_insurance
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
)
SELECT p.age_group, v.diagnosis, CAST(count(*) AS BIGINT) AS visit_count
FROM fact_hospital_visit v JOIN dim_patient p ON v.patient_id = p.patient_id
GROUP BY p.age_group, v.diagnosis ORDER BY age_group, visit_count DESC
