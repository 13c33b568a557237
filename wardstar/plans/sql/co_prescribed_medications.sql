-- co_prescribed_medications: reference result over the raw tables, for checking the Spark job.
WITH stg_prescriptions AS (
  SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, dosage, frequency, prescribed_date, refill_allowed, refill_count FROM (
    SELECT *, row_number() OVER (PARTITION BY prescription_id ORDER BY patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, medication_id ASC NULLS FIRST, quantity ASC NULLS FIRST, dosage ASC NULLS FIRST, frequency ASC NULLS FIRST, prescribed_date ASC NULLS FIRST, refill_allowed ASC NULLS FIRST, refill_count ASC NULLS FIRST) AS rn
    FROM (SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, trim(dosage, ' ') AS dosage, trim(frequency, ' ') AS frequency, prescribed_date, refill_allowed, refill_count FROM prescriptions)
  ) WHERE rn = 1
),
received AS (SELECT DISTINCT patient_id, medication_id FROM stg_prescriptions WHERE patient_id IS NOT NULL AND medication_id IS NOT NULL),
alone AS (SELECT medication_id, count(*) AS n FROM received GROUP BY 1)
SELECT a.medication_id AS medication_a, b.medication_id AS medication_b, count(*) AS patients_both,
  any_value(x.n) AS patients_a, any_value(y.n) AS patients_b,
  count(*) * (SELECT count(DISTINCT patient_id) FROM received)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM received a JOIN received b ON a.patient_id = b.patient_id AND a.medication_id < b.medication_id
JOIN alone x ON x.medication_id = a.medication_id JOIN alone y ON y.medication_id = b.medication_id
GROUP BY 1, 2
