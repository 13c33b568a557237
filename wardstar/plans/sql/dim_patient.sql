-- dim_patient: reference result over the raw tables, for checking the Spark job.
WITH stg_patients AS (
  SELECT patient_id, first_name, last_name, dob, sex, blood_type FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, dob ASC NULLS FIRST, sex ASC NULLS FIRST, blood_type ASC NULLS FIRST) AS rn
    FROM (SELECT patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, dob, upper(trim(sex, ' ')) AS sex, upper(trim(blood_type, ' ')) AS blood_type FROM patients)
  ) WHERE rn = 1
),
stg_patient_insurance AS (
  SELECT DISTINCT patient_id, insurance_provider_id FROM patient_insurance
),
stg_insurance_providers AS (
  SELECT insurance_provider_id, provider_name, plan_type, phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY insurance_provider_id ORDER BY provider_name ASC NULLS FIRST, plan_type ASC NULLS FIRST, phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT insurance_provider_id, trim(provider_name, ' ') AS provider_name, trim(plan_type, ' ') AS plan_type, trim(phone_no, ' ') AS phone_no FROM insurance_providers)
  ) WHERE rn = 1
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
SELECT * FROM dim_patient
