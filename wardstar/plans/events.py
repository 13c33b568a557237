"""Patient-event topic: decoding, the stored-event table and event analytics.

A message is valid when its value is a JSON object with a text event_id, a
text event_type, an integer patient_id and an ISO 8601 event_time carrying a
UTC offset. Valid messages keep the whole object as their payload; invalid
ones go to a quarantine with a reason. The stored-event table holds the first
received copy of each event_id (earliest received_at, then partition, then
offset); later copies add nothing, however late or different they are.

The transforms here work on batch and streaming DataFrames alike, except the
per-event_id choice of the stored copy, which streaming ingestion makes
against the table already stored (see streaming.ingest).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import half_away_ratio, plain_label, utc_date, utc_hour_start
from wardstar.operators.dedup import earliest_row_per_key, latest_row_per_key
from wardstar.operators.distinct import approx_distinct_by_group
from wardstar.operators.intervals import key_to_date, stay_days

# Text fields are parsed as variants, which keep the difference between "5" and 5.
ENVELOPE_DDL = "event_id variant, event_type variant, patient_id bigint, event_time string"
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Fields of each known event type, as carried in the payload.
EVENT_TYPE_FIELDS: dict[str, str] = {
    "admission": "admission_type string, room_no string, diagnosis string",
    "lab_result": (
        "test_name string, result_value double, unit string, reference_range string, abnormal_flag boolean"
    ),
    "vital_sign": (
        "heart_rate_bpm int, systolic_bp int, diastolic_bp int, temperature_f double, spo2_pct int"
    ),
}

STORED_COLUMNS = ["event_id", "event_type", "patient_id", "event_time", "payload", "consumed_at"]


def _text(value: Column) -> Column:
    """A JSON value that is text, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the envelope of each message and classify it.

    Adds event_id, event_type, patient_id, event_time (timestamp), payload and
    reject_reason: NULL for a valid message, 'not_json' when the value is NULL
    or not a JSON object, 'missing_field' when a required field is absent,
    NULL or of the wrong type.
    """

    # Spark reckons 2 KB for a variant. Columns of variants that are dropped later would make it
    # take the events for a hundredth of their size, and broadcast them in joins.
    def fields(env: Column) -> Column:
        texts = [_text(env[name]).alias(name) for name in ("event_id", "event_type")]
        return F.struct(*texts, env["patient_id"].alias("patient_id"), env["event_time"].alias("event_time"))

    env = F.from_json("value", ENVELOPE_DDL)
    # The parse runs inside a one-element generator: filters on its fields are then
    # evaluated above it instead of being pushed below with the parse repeated.
    df = messages.select(*messages.columns, F.explode(F.transform(F.array(env), fields)).alias("_env"))
    raw_time = F.col("_env.event_time")
    event_time = F.when(raw_time.rlike(_ISO_WITH_OFFSET), F.try_to_timestamp(raw_time))
    # Between brackets, a whole object is an array of one; text after it makes the array invalid or longer.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]"))) == 1
    is_object = F.coalesce(F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$") & alone, F.lit(False))
    complete = reduce(Column.__and__, [x.isNotNull() for x in (*map(F.col, ("_env.event_id", "_env.event_type", "_env.patient_id")), event_time)])
    return df.select(
        *[c for c in messages.columns],
        "_env.event_id",
        "_env.event_type",
        "_env.patient_id",
        event_time.alias("event_time"),
        F.col("value").alias("payload"),
        F.when(~is_object, F.lit("not_json"))
        .when(~complete, F.lit("missing_field"))
        .alias("reject_reason"),
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """Every valid message with its envelope, resends included."""
    return decode_messages(messages).where(F.col("reject_reason").isNull()).select(
        "msg_partition", "msg_offset", "received_at", "event_id", "event_type", "patient_id", "event_time", "payload"
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be stored, unchanged, with the reason."""
    return decode_messages(messages).where(F.col("reject_reason").isNotNull()).select(
        "msg_partition", "msg_offset", "received_at", "value", F.col("reject_reason").alias("reason")
    )


def first_deliveries(valid: DataFrame, payload: bool = True) -> DataFrame:
    """The first received copy of each event_id among valid messages; without payloads, none is shuffled."""
    cols = ["event_id", "received_at", "msg_partition", "msg_offset", "event_type", "patient_id", "event_time"]
    cols += ["payload"] if payload else []
    return earliest_row_per_key(valid.select(cols), ["event_id"], ["received_at", "msg_partition", "msg_offset"])


def stored_events(messages: DataFrame, consumed_at: Column | None = None, payload: bool = True) -> DataFrame:
    """The stored-event table built in one batch: one row per distinct valid event_id.

    Also keeps received_at, the delivery time of the stored copy. Jobs that only count leave out the payload.
    """
    first = first_deliveries(valid_events(messages), payload)
    stamp = F.current_timestamp() if consumed_at is None else consumed_at
    cols = [c for c in STORED_COLUMNS[:-1] if c in first.columns]
    return first.select(*cols, stamp.alias("consumed_at"), "received_at")


def consumed_counts(valid: DataFrame) -> DataFrame:
    """Valid messages consumed per event type, resends included."""
    return valid.groupBy("event_type").agg(F.count(F.lit(1)).alias("consumed"))


def stored_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def typed_events(stored: DataFrame, event_type: str) -> DataFrame:
    """Stored events of exactly one type, with that type's fields read from the payload.

    A field that is absent or of another type is NULL.
    """
    kinds = [f.split() for f in EVENT_TYPE_FIELDS[event_type].split(",")]
    fields = ", ".join(f"{n} {'variant' if kind == 'string' else kind}" for n, kind in kinds)
    return (
        stored.where(F.col("event_type") == F.lit(event_type))
        .withColumn("_f", F.from_json("payload", fields))
        .select("event_id", "patient_id", "event_time", 
                *[(_text(F.col(f"_f.{n}")) if kind == "string" else F.col(f"_f.{n}")).alias(n) for n, kind in kinds])
    )


def duplicate_deliveries(valid: DataFrame) -> DataFrame:
    """Event ids carried by two or more valid messages.

    Payloads are compared as JSON values: each is re-encoded from its parsed
    form, which orders keys and drops spacing. Only their hashes are shuffled.
    """
    canonical = F.coalesce(F.to_json(F.try_parse_json("payload")), F.col("payload"))  # an object that repeats a key
    return (
        valid.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.unhex(F.sha2(canonical, 256))).alias("distinct_payloads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def hourly_counts(stored: DataFrame) -> DataFrame:
    """Stored events per event type and UTC hour of event time."""
    return stored.groupBy(utc_hour_start("event_time").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def daily_counts(stored: DataFrame) -> DataFrame:
    """Stored events and their distinct patients per UTC date of event time and event type."""
    return stored.groupBy(utc_date("event_time").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("patient_id").alias("patients")
    )


def lateness_stats(stored: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Delivery delay of stored events per type: mean, maximum, and count over the threshold."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        stored.select("event_type", delay.alias("_delay"))
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("_delay").alias("mean_delay_s"),
            F.max("_delay").alias("max_delay_s"),
            F.count(F.when(F.col("_delay") > threshold_s, F.lit(1))).alias("late_events"),
        )
    )


def events_for_unknown_patients(stored: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient_id of stored events without a staged patient: count, first and last event time."""
    per_patient = (
        stored.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull())
    return per_patient.join(known, "patient_id", "left_anti")


def admissions_by_day(admissions: DataFrame) -> DataFrame:
    """Admission events per UTC date of event time and type of admission."""
    return admissions.groupBy(utc_date("event_time").alias("admission_date"), plain_label("admission_type").alias("admission_type")).agg(
        F.count(F.lit(1)).alias("admissions")
    )


def serve_daily_admissions(visits: DataFrame, streamed: DataFrame, loaded_until: dt.date) -> DataFrame:
    """Admissions per day and type: from the warehouse's visits up to its last load, then from the stream.

    `streamed` holds counts as of `admissions_by_day`. Once the warehouse has loaded a day, its
    visits replace the stream's count of that day, so no day mixes the two or counts twice.
    """
    loaded = visits.where(F.col("admission_date") <= F.lit(loaded_until))
    loaded = loaded.groupBy("admission_date", plain_label("admission_type").alias("admission_type")).agg(F.count(F.lit(1)).alias("admissions"))
    since = streamed.where(F.col("admission_date") > F.lit(loaded_until))
    return loaded.withColumn("source", F.lit("warehouse")).unionByName(since.withColumn("source", F.lit("stream")))


def latest_vitals(vitals: DataFrame) -> DataFrame:
    """Each patient's vital-sign reading with the greatest event_time."""
    cols = ["patient_id", "event_id", "event_time", "heart_rate_bpm", "systolic_bp", "diastolic_bp",
            "temperature_f", "spo2_pct"]
    return latest_row_per_key(vitals.select(cols), ["patient_id"], ["event_time"])


def abnormal_lab_rate(labs: DataFrame) -> DataFrame:
    """Results, abnormal results and abnormal share (0-100, 1 place) per lab test."""
    return (
        labs.groupBy("test_name")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count(F.when(F.col("abnormal_flag"), F.lit(1))).alias("abnormal"),
        )
        .select(
            "test_name",
            "results",
            "abnormal",
            half_away_ratio("100 * abnormal", "results", 1, "decimal(4,1)").alias("abnormal_pct"),
        )
    )


_RANGE = r"^(-?\d+(?:\.\d+)?)-(-?\d+(?:\.\d+)?)$"


def lab_flag_mismatches(labs: DataFrame) -> DataFrame:
    """Lab results whose abnormal flag disagrees with their own 'low-high' reference range."""
    rng = F.trim(F.col("reference_range"))
    low = F.when(rng.rlike(_RANGE), F.regexp_extract(rng, _RANGE, 1)).cast("double")
    high = F.when(rng.rlike(_RANGE), F.regexp_extract(rng, _RANGE, 2)).cast("double")
    out = (F.col("result_value") < low) | (F.col("result_value") > high)
    return (
        labs.select("event_id", "test_name", "result_value", "reference_range", "abnormal_flag",
                    out.alias("out_of_range"))
        .where(
            F.col("result_value").isNotNull()
            & F.col("abnormal_flag").isNotNull()
            & F.col("out_of_range").isNotNull()
            & (F.col("out_of_range") != F.col("abnormal_flag"))
        )
    )


def _days_in_house(visits: DataFrame, dated: DataFrame, *columns: str) -> DataFrame:
    """One row per day of each stay: `columns` of the visit, _pid and _day.

    Days after the last one of `dated` (column _on) are left out, so that a discharge date
    that stands for "not yet" doesn't add a row for each day until then.
    """
    last, end = dated.select(F.max("_on")).scalar(), F.col("discharge_date")
    stays = visits.where(F.col("patient_id").isNotNull()).withColumn("discharge_date", F.when(end <= last, end).when(end > last, last))
    days = stay_days(stays, "admission_date", "discharge_date", "_day").select(
        *columns, F.col("patient_id").alias("_pid"), "_day"
    )
    # Spark can't foresee how many days the stays have, and might broadcast them all.
    return days.hint("merge")


def _days_by_hospital(facts: DataFrame, dated: DataFrame) -> DataFrame:
    stays = facts.withColumns({c: key_to_date(c) for c in ("admission_date", "discharge_date")})
    return _days_in_house(stays, dated, "hospital")


def events_during_stay_by_type(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored events of every type whose UTC date falls within a stay of the same patient,
    counted per (hospital name of the stay, event_type); an event in overlapping stays counts
    once per stay. Events are reduced per (patient, day, type) before the stay join.
    """
    per_day = (
        stored.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", utc_date("event_time").alias("_on"), "event_type")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    days = _days_by_hospital(facts, per_day)
    return (
        per_day.join(days, (F.col("patient_id") == F.col("_pid")) & (F.col("_on") == F.col("_day")))
        .groupBy("hospital", "event_type")
        .agg(F.sum("_n").cast("bigint").alias("events"))
    )


def labs_during_stay(labs: DataFrame, visits: DataFrame) -> DataFrame:
    """Lab results whose UTC date falls within a visit of the same patient.

    Visits are expanded to their days in house and joined on (patient, day),
    so a patient with many results is spread over the days of the year.
    """
    dated = labs.where(F.col("patient_id").isNotNull()).withColumn("_on", utc_date("event_time"))
    days = _days_in_house(visits, dated, "visit_id")
    return dated.join(days, (F.col("patient_id") == F.col("_pid")) & (F.col("_on") == F.col("_day"))).select(
        "visit_id", "event_id", "patient_id", "event_time", "test_name", "result_value", "abnormal_flag"
    )


def abnormal_labs_during_stay_by_hospital(labs: DataFrame, facts: DataFrame) -> DataFrame:
    """Lab results taken during stays and their abnormal share (0-100, 1 place), per hospital name.

    A result taken during several overlapping stays counts once per stay, like
    lab_results_during_stay; the hospital is the visit's (NULL is a group).
    """
    per_day = (
        labs.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", utc_date("event_time").alias("_on"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("abnormal_flag"), F.lit(1))).alias("_abn"))
    )
    days = _days_by_hospital(facts, per_day)
    return (
        per_day.join(days, (F.col("patient_id") == F.col("_pid")) & (F.col("_on") == F.col("_day")))
        .groupBy("hospital")
        .agg(F.sum("_n").cast("bigint").alias("results"), F.sum("_abn").cast("bigint").alias("abnormal"))
        .select(
            "hospital",
            "results",
            "abnormal",
            half_away_ratio("100 * abnormal", "results", 1, "decimal(4,1)").alias("abnormal_pct"),
        )
    )


def distinct_patients_by_day(stored: DataFrame) -> DataFrame:
    """Approximate distinct patients with stored events per UTC day (exact for small days)."""
    days = stored.select(utc_date("event_time").alias("event_date"), "patient_id")
    return approx_distinct_by_group(days, "event_date", "patient_id", "patients")


def vitals_hourly(vitals: DataFrame) -> DataFrame:
    """Per patient and UTC hour: readings, mean heart rate, lowest SpO2, highest temperature."""
    return vitals.groupBy("patient_id", utc_hour_start("event_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("heart_rate_bpm").alias("mean_heart_rate"),
        F.min("spo2_pct").alias("min_spo2_pct"),
        F.max("temperature_f").alias("max_temperature_f"),
    )


def top_patients(stored: DataFrame, k: int = 10) -> DataFrame:
    """The k patients with most stored events (ties broken by patient_id)."""
    return (
        stored.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("patient_id").asc())
        .limit(k)
    )
