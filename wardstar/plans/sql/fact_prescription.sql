-- fact_prescription: reference result over the raw tables, for checking the Spark job.
WITH stg_prescriptions AS (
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
)
SELECT * FROM fact_prescription
