-- dim_medication: reference result over the raw tables, for checking the Spark job.
WITH stg_medications AS (
  SELECT medication_id, medication_name, pharma_company, category, medication_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY medication_id ORDER BY medication_name ASC NULLS FIRST, pharma_company ASC NULLS FIRST, category ASC NULLS FIRST, medication_cost ASC NULLS FIRST) AS rn
    FROM (SELECT medication_id, trim(medication_name, ' ') AS medication_name, trim(pharma_company, ' ') AS pharma_company, trim(category, ' ') AS category, medication_cost FROM medications)
  ) WHERE rn = 1
),
dim_medication AS (SELECT medication_id, medication_name, pharma_company, category FROM stg_medications)
SELECT * FROM dim_medication
