-- lake_month_visits: reference result over the raw tables, for checking the Spark job.
WITH enriched AS (
  SELECT v.procedure_id, v.hospital_id, v.doctor_id, v.patient_id, v.visit_id, v.admission_date, v.discharge_date,
    v.insurance_provider_id, v.room_no, v.admission_type, v.diagnosis, p.first_name, p.last_name, p.dob, p.sex, p.blood_type,
    d.first_name AS doctor_first_name, d.last_name AS doctor_last_name, d.specialty, h.hospital_name,
    pr.procedure_name, pr.medical_category, pr.procedure_charge,
    CAST(year(v.admission_date) AS INTEGER) AS admission_year, CAST(month(v.admission_date) AS INTEGER) AS admission_month,
    CAST(v.discharge_date - v.admission_date AS INTEGER) AS length_of_stay
  FROM hospital_visits v LEFT JOIN patients p ON v.patient_id = p.patient_id
  LEFT JOIN doctors d ON v.doctor_id = d.doctor_id LEFT JOIN hospitals h ON v.hospital_id = h.hospital_id
  LEFT JOIN procedures pr ON v.procedure_id = pr.procedure_id
)
SELECT * FROM enriched
WHERE admission_year * 100 + admission_month =
  (SELECT max(admission_year * 100 + admission_month) FROM enriched WHERE admission_year IS NOT NULL)
