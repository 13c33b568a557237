-- dim_procedure: reference result over the raw tables, for checking the Spark job.
WITH stg_procedures AS (
  SELECT procedure_id, procedure_name, medical_category, procedure_charge FROM (
    SELECT *, row_number() OVER (PARTITION BY procedure_id ORDER BY procedure_name ASC NULLS FIRST, medical_category ASC NULLS FIRST, procedure_charge ASC NULLS FIRST) AS rn
    FROM (SELECT procedure_id, trim(procedure_name, ' ') AS procedure_name, trim(medical_category, ' ') AS medical_category, procedure_charge FROM procedures)
  ) WHERE rn = 1
),
dim_procedure AS (SELECT procedure_id, procedure_name, medical_category FROM stg_procedures)
SELECT * FROM dim_procedure
