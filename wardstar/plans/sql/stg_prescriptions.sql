-- stg_prescriptions: reference result over the raw tables, for checking the Spark job.
WITH stg_prescriptions AS (
  SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, dosage, frequency, prescribed_date, refill_allowed, refill_count FROM (
    SELECT *, row_number() OVER (PARTITION BY prescription_id ORDER BY patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, medication_id ASC NULLS FIRST, quantity ASC NULLS FIRST, dosage ASC NULLS FIRST, frequency ASC NULLS FIRST, prescribed_date ASC NULLS FIRST, refill_allowed ASC NULLS FIRST, refill_count ASC NULLS FIRST) AS rn
    FROM (SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, trim(dosage, ' ') AS dosage, trim(frequency, ' ') AS frequency, prescribed_date, refill_allowed, refill_count FROM prescriptions)
  ) WHERE rn = 1
)
SELECT * FROM stg_prescriptions
