-- events_for_unknown_patients: reference result over the raw tables, for checking the Spark job.
WITH stg_patients AS (
  SELECT patient_id, first_name, last_name, dob, sex, blood_type FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, dob ASC NULLS FIRST, sex ASC NULLS FIRST, blood_type ASC NULLS FIRST) AS rn
    FROM (SELECT patient_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, dob, upper(trim(sex, ' ')) AS sex, upper(trim(blood_type, ' ')) AS blood_type FROM patients)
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
)
SELECT patient_id, CAST(count(*) AS BIGINT) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM stored WHERE patient_id NOT IN (SELECT patient_id FROM stg_patients WHERE patient_id IS NOT NULL) GROUP BY patient_id
