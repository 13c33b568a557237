-- stg_doctors: reference result over the raw tables, for checking the Spark job.
WITH stg_doctors AS (
  SELECT doctor_id, first_name, last_name, hospital_affi, specialty, doc_phone_no FROM (
    SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, hospital_affi ASC NULLS FIRST, specialty ASC NULLS FIRST, doc_phone_no ASC NULLS FIRST) AS rn
    FROM (SELECT doctor_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, hospital_affi, trim(specialty, ' ') AS specialty, trim(doc_phone_no, ' ') AS doc_phone_no FROM doctors)
  ) WHERE rn = 1
)
SELECT * FROM stg_doctors
