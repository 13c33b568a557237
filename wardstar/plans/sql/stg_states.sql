-- stg_states: reference result over the raw tables, for checking the Spark job.
WITH stg_states AS (
  SELECT state_id, state_name, state_abbr FROM (
    SELECT *, row_number() OVER (PARTITION BY state_id ORDER BY state_name ASC NULLS FIRST, state_abbr ASC NULLS FIRST) AS rn
    FROM (SELECT state_id, trim(state_name, ' ') AS state_name, upper(trim(state_abbr, ' ')) AS state_abbr FROM (SELECT state_id, state_name, state_abbr FROM cities WHERE state_id IS NOT NULL))
  ) WHERE rn = 1
)
SELECT * FROM stg_states
