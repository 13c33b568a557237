-- daily_admissions_serving: reference result over the raw tables, for checking the Spark job.
WITH stg_hospital_visits AS (
  SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, room_no, admission_type, procedure_id, diagnosis FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY admission_date ASC NULLS FIRST, discharge_date ASC NULLS FIRST, patient_id ASC NULLS FIRST, doctor_id ASC NULLS FIRST, hospital_id ASC NULLS FIRST, insurance_provider_id ASC NULLS FIRST, room_no ASC NULLS FIRST, admission_type ASC NULLS FIRST, procedure_id ASC NULLS FIRST, diagnosis ASC NULLS FIRST) AS rn
    FROM (SELECT visit_id, admission_date, discharge_date, patient_id, doctor_id, hospital_id, insurance_provider_id, trim(room_no, ' ') AS room_no, trim(admission_type, ' ') AS admission_type, procedure_id, trim(diagnosis, ' ') AS diagnosis FROM hospital_visits)
  ) WHERE rn = 1
),
msgs AS (
  SELECT msg_partition, msg_offset, received_at, value,
    CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN 1 ELSE 0 END AS is_obj
  FROM patient_event_messages
),
env AS (
  SELECT msg_partition, msg_offset, received_at, value,
    CASE WHEN is_obj = 1 AND json_type(value, '$.event_id') = 'VARCHAR' THEN value ->> '$.event_id' END AS event_id,
    CASE WHEN is_obj = 1 AND json_type(value, '$.event_type') = 'VARCHAR' THEN value ->> '$.event_type' END AS event_type,
    CASE WHEN is_obj = 1 AND json_type(value, '$.patient_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.patient_id' AS BIGINT) END AS patient_id,
    CASE WHEN is_obj = 1 AND json_type(value, '$.event_time') = 'VARCHAR' AND regexp_matches(value ->> '$.event_time', '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
         THEN TRY_CAST(value ->> '$.event_time' AS TIMESTAMPTZ) END AS event_time,
    is_obj
  FROM msgs
),
valid AS (
  SELECT msg_partition, msg_offset, received_at, event_id, event_type, patient_id, event_time, value AS payload FROM env
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND patient_id IS NOT NULL AND event_time IS NOT NULL
),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_partition, msg_offset) AS rn FROM valid) WHERE rn = 1
),
admitted AS (
  SELECT admission_date, admission_type, 'warehouse' AS source FROM stg_hospital_visits WHERE admission_date <= DATE '2025-09-30'
  UNION ALL
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE), payload ->> '$.admission_type', 'stream' FROM stored
  WHERE event_type = 'admission' AND CAST(event_time AT TIME ZONE 'UTC' AS DATE) > DATE '2025-09-30'
)
SELECT admission_date, lower(trim(admission_type, ' ' || chr(9))) AS admission_type, count(*) AS admissions, source
FROM admitted GROUP BY ALL
