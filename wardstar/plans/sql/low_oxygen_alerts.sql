-- low_oxygen_alerts: reference result over the raw tables, for checking the Spark job.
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
vit AS (
  SELECT event_id, patient_id, event_time, TRY_CAST(payload -> '$.spo2_pct' AS INTEGER) AS spo2_pct FROM stored WHERE event_type = 'vital_sign'
),
ordered AS (
  SELECT *, spo2_pct < 92 AS low, lag(spo2_pct < 92) OVER w AS low_before, lag(event_time) OVER w AS time_before
  FROM vit WHERE spo2_pct IS NOT NULL WINDOW w AS (PARTITION BY patient_id ORDER BY event_time, event_id)
),
runs AS (
  SELECT *, sum(CASE WHEN low AND low_before AND event_time <= time_before + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
    OVER (PARTITION BY patient_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
)
SELECT arg_min(event_id, (event_time, event_id)) AS first_event_id, patient_id, min(event_time) AS started_at,
  max(event_time) AS last_low_at, count(*) AS readings, min(spo2_pct) AS lowest_spo2_pct
FROM runs WHERE low GROUP BY patient_id, run HAVING count(*) >= 2
