-- stg_patient_insurance: reference result over the raw tables, for checking the Spark job.
WITH stg_patient_insurance AS (
  SELECT DISTINCT patient_id, insurance_provider_id FROM patient_insurance
)
SELECT * FROM stg_patient_insurance
