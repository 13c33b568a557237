-- raw_load_counts: reference result over the raw tables, for checking the Spark job.
SELECT 'raw.patients' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM patients
UNION ALL
SELECT 'raw.hospital_visits', CAST(count(*) AS BIGINT) FROM hospital_visits
UNION ALL
SELECT 'raw.prescriptions', CAST(count(*) AS BIGINT) FROM prescriptions
