-- null_key_violations: reference result over the raw tables, for checking the Spark job.
SELECT 'cities' AS table_name, 'city_id' AS column_name, CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS null_rows FROM cities
UNION ALL
SELECT 'addresses' AS table_name, 'address_id' AS column_name, CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) AS null_rows FROM addresses
UNION ALL
SELECT 'hospitals' AS table_name, 'hospital_id' AS column_name, CAST(count(*) FILTER (WHERE hospital_id IS NULL) AS BIGINT) AS null_rows FROM hospitals
UNION ALL
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, CAST(count(*) FILTER (WHERE doctor_id IS NULL) AS BIGINT) AS null_rows FROM doctors
UNION ALL
SELECT 'medications' AS table_name, 'medication_id' AS column_name, CAST(count(*) FILTER (WHERE medication_id IS NULL) AS BIGINT) AS null_rows FROM medications
UNION ALL
SELECT 'procedures' AS table_name, 'procedure_id' AS column_name, CAST(count(*) FILTER (WHERE procedure_id IS NULL) AS BIGINT) AS null_rows FROM procedures
UNION ALL
SELECT 'insurance_providers' AS table_name, 'insurance_provider_id' AS column_name, CAST(count(*) FILTER (WHERE insurance_provider_id IS NULL) AS BIGINT) AS null_rows FROM insurance_providers
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows FROM patients
UNION ALL
SELECT 'patient_insurance' AS table_name, 'patient_id' AS column_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS null_rows FROM patient_insurance
UNION ALL
SELECT 'patient_insurance' AS table_name, 'insurance_provider_id' AS column_name, CAST(count(*) FILTER (WHERE insurance_provider_id IS NULL) AS BIGINT) AS null_rows FROM patient_insurance
UNION ALL
SELECT 'prescriptions' AS table_name, 'prescription_id' AS column_name, CAST(count(*) FILTER (WHERE prescription_id IS NULL) AS BIGINT) AS null_rows FROM prescriptions
UNION ALL
SELECT 'hospital_visits' AS table_name, 'visit_id' AS column_name, CAST(count(*) FILTER (WHERE visit_id IS NULL) AS BIGINT) AS null_rows FROM hospital_visits
