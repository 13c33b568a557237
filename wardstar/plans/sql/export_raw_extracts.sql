-- export_raw_extracts: reference result over the raw tables, for checking the Spark job.
SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cities
UNION ALL
SELECT 'addresses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM addresses
UNION ALL
SELECT 'hospitals' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM hospitals
UNION ALL
SELECT 'doctors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM doctors
UNION ALL
SELECT 'medications' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM medications
UNION ALL
SELECT 'procedures' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM procedures
UNION ALL
SELECT 'insurance_providers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM insurance_providers
UNION ALL
SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM patients
UNION ALL
SELECT 'patient_insurance' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM patient_insurance
UNION ALL
SELECT 'prescriptions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM prescriptions
UNION ALL
SELECT 'hospital_visits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM hospital_visits
