-- readmissions_within_30_days: reference result over the raw tables, for checking the Spark job.
WITH stg_hospital_visits AS (
  SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, room_no, admission_type, procedure_id, diagnosis FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, hospital_id ASC NULLS FIRST, insurance_provider_id ASC NULLS FIRST, room_no ASC NULLS FIRST, admission_type ASC NULLS FIRST, procedure_id ASC NULLS FIRST, diagnosis ASC NULLS FIRST) AS rn
    FROM (SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, trim(room_no, ' ') AS room_no, trim(admission_type, ' ') AS admission_type, procedure_id, trim(diagnosis, ' ') AS diagnosis FROM hospital_visits)
  ) WHERE rn = 1
),
el AS (SELECT visit_id, patient_id, admission_date, discharge_date FROM stg_hospital_visits
       WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date),
pairs AS (SELECT v.visit_id, v.patient_id, v.admission_date, u.visit_id AS prev_id, u.discharge_date AS prev_dis,
                 row_number() OVER (PARTITION BY v.visit_id ORDER BY u.discharge_date DESC, u.visit_id) AS rk
          FROM el v JOIN el u ON u.patient_id = v.patient_id AND u.admission_date < v.admission_date
           AND u.discharge_date <= v.admission_date AND v.admission_date <= u.discharge_date + 30)
SELECT visit_id, patient_id, admission_date, prev_id AS previous_visit_id, CAST(admission_date - prev_dis AS INTEGER) AS days_since_discharge
FROM pairs WHERE rk = 1
