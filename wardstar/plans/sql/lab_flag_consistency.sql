-- lab_flag_consistency: reference result over the raw tables, for checking the Spark job.
WITH msgs AS (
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
lab AS (SELECT event_id, patient_id, event_time, payload ->> '$.test_name' AS test_name,
  TRY_CAST(payload -> '$.result_value' AS DOUBLE) AS result_value, payload ->> '$.unit' AS unit,
  payload ->> '$.reference_range' AS reference_range, TRY_CAST(payload -> '$.abnormal_flag' AS BOOLEAN) AS abnormal_flag
  FROM stored WHERE event_type = 'lab_result'),
parsed AS (SELECT *, CASE WHEN regexp_matches(trim(reference_range), '^(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)$')
    THEN CAST(regexp_extract(trim(reference_range), '^(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) END AS lo,
  CASE WHEN regexp_matches(trim(reference_range), '^(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)$')
    THEN CAST(regexp_extract(trim(reference_range), '^(-?[0-9]+(\.[0-9]+)?)-(-?[0-9]+(\.[0-9]+)?)$', 3) AS DOUBLE) END AS hi FROM lab)
SELECT event_id, test_name, result_value, reference_range, abnormal_flag, (result_value < lo OR result_value > hi) AS out_of_range
FROM parsed WHERE result_value IS NOT NULL AND abnormal_flag IS NOT NULL AND (result_value < lo OR result_value > hi) IS NOT NULL
  AND (result_value < lo OR result_value > hi) <> abnormal_flag
