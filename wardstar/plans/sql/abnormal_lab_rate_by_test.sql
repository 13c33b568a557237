-- abnormal_lab_rate_by_test: reference result over the raw tables, for checking the Spark job.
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
)
SELECT test_name, CAST(count(*) AS BIGINT) AS results, CAST(count(*) FILTER (WHERE flag) AS BIGINT) AS abnormal,
  CAST(CASE WHEN count(*) IS NULL OR count(*) = 0 OR count(*) FILTER (WHERE flag) * 1000 IS NULL THEN NULL ELSE CAST(sign(CAST(count(*) FILTER (WHERE flag) * 1000 AS HUGEINT)) * ((2 * abs(CAST(count(*) FILTER (WHERE flag) * 1000 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(38,0)) / 10 END AS DECIMAL(4,1)) AS abnormal_pct
FROM (SELECT payload ->> '$.test_name' AS test_name, TRY_CAST(payload -> '$.abnormal_flag' AS BOOLEAN) AS flag FROM stored WHERE event_type = 'lab_result')
GROUP BY test_name
