-- unique_key_violations: reference result over the raw tables, for checking the Spark job.
SELECT 'cities' AS table_name, CAST(city_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT city_id, city_name, state_id, state_name, state_abbr, count(*) AS n FROM cities WHERE city_id IS NOT NULL GROUP BY ALL) GROUP BY city_id HAVING sum(n) > 1
UNION ALL
SELECT 'addresses' AS table_name, CAST(address_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT address_id, street_address, city_id, zip, count(*) AS n FROM addresses WHERE address_id IS NOT NULL GROUP BY ALL) GROUP BY address_id HAVING sum(n) > 1
UNION ALL
SELECT 'hospitals' AS table_name, CAST(hospital_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT hospital_id, hospital_name, address_id, hospital_phone_no, count(*) AS n FROM hospitals WHERE hospital_id IS NOT NULL GROUP BY ALL) GROUP BY hospital_id HAVING sum(n) > 1
UNION ALL
SELECT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT doctor_id, first_name, last_name, hospital_affi, specialty, doc_phone_no, count(*) AS n FROM doctors WHERE doctor_id IS NOT NULL GROUP BY ALL) GROUP BY doctor_id HAVING sum(n) > 1
UNION ALL
SELECT 'medications' AS table_name, CAST(medication_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT medication_id, medication_name, pharma_company, category, medication_cost, count(*) AS n FROM medications WHERE medication_id IS NOT NULL GROUP BY ALL) GROUP BY medication_id HAVING sum(n) > 1
UNION ALL
SELECT 'procedures' AS table_name, CAST(procedure_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT procedure_id, procedure_name, medical_category, procedure_charge, count(*) AS n FROM procedures WHERE procedure_id IS NOT NULL GROUP BY ALL) GROUP BY procedure_id HAVING sum(n) > 1
UNION ALL
SELECT 'insurance_providers' AS table_name, CAST(insurance_provider_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT insurance_provider_id, provider_name, plan_type, phone_no, count(*) AS n FROM insurance_providers WHERE insurance_provider_id IS NOT NULL GROUP BY ALL) GROUP BY insurance_provider_id HAVING sum(n) > 1
UNION ALL
SELECT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT patient_id, first_name, last_name, dob, sex, blood_type, count(*) AS n FROM patients WHERE patient_id IS NOT NULL GROUP BY ALL) GROUP BY patient_id HAVING sum(n) > 1
UNION ALL
SELECT 'patient_insurance' AS table_name, CAST(patient_id AS VARCHAR) || '|' || CAST(insurance_provider_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT patient_id, insurance_provider_id, count(*) AS n FROM patient_insurance WHERE patient_id IS NOT NULL AND insurance_provider_id IS NOT NULL GROUP BY ALL) GROUP BY patient_id, insurance_provider_id HAVING sum(n) > 1
UNION ALL
SELECT 'prescriptions' AS table_name, CAST(prescription_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT prescription_id, patient_id, doctor_id, medication_id, quantity, dosage, frequency, prescribed_date, refill_allowed, refill_count, count(*) AS n FROM prescriptions WHERE prescription_id IS NOT NULL GROUP BY ALL) GROUP BY prescription_id HAVING sum(n) > 1
UNION ALL
SELECT 'hospital_visits' AS table_name, CAST(visit_id AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, room_no, admission_type, procedure_id, diagnosis, count(*) AS n FROM hospital_visits WHERE visit_id IS NOT NULL GROUP BY ALL) GROUP BY visit_id HAVING sum(n) > 1
