-- stg_patients: reference result over the raw tables, for checking the Spark job.
WITH stg_patients AS (
  SELECT patient_id, first_name, last_name, dob, sex, blood_type FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, dob ASC NULLS FIRST, sex ASC NULLS FIRST, blood_type ASC NULLS FIRST) AS rn
    FROM (SELECT patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, dob, upper(trim(sex, ' ')) AS sex, upper(trim(blood_type, ' ')) AS blood_type FROM patients)
  ) WHERE rn = 1
)
SELECT * FROM stg_patients
