"""What happened to each patient over time: timelines, episodes of care, follow-ups, record versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardstar.functions import epoch_day
from wardstar.operators.ordering import next_in_order, number_in_order
from wardstar.sources.layers import new_run_dir, publish, published_locations


def _midnight(day: str) -> Column:
    return F.timestamp_seconds(epoch_day(day).cast("bigint") * 86400)


def _utc_day(time: str) -> Column:
    return F.floor(F.unix_seconds(F.col(time)) / 86400)


def patient_timeline(visits: DataFrame, prescriptions: DataFrame, medications: DataFrame, events: DataFrame) -> DataFrame:
    """One numbered history per patient of visits, prescriptions and stored events.

    Records without a patient, time or id are left out. Dates count as midnight UTC.
    """
    names = medications.where("medication_id IS NOT NULL").select("medication_id", "medication_name")
    parts = [
        (visits, "visit", "visit_id", _midnight("admission_date"), "diagnosis"),
        (prescriptions.join(names, "medication_id", "left"), "prescription", "prescription_id",
         _midnight("prescribed_date"), "medication_name"),
        (events, "event", "event_id", F.col("event_time"), "event_type"),
    ]
    records = None
    for df, kind, key, time, title in parts:
        part = df.select("patient_id", time.alias("occurred_at"), F.lit(kind).alias("kind"),
                         F.col(key).cast("string").alias("record_id"), F.col(title).alias("title"))
        records = part if records is None else records.unionByName(part)
    records = records.dropna(subset=["patient_id", "occurred_at", "record_id"])
    order = ["occurred_at", "kind", "record_id"]
    return number_in_order(records, ["patient_id"], _utc_day("occurred_at"), order, "entry_no").select(
        "patient_id", "entry_no", *order, "title"
    )


def inpatient_episodes(visits: DataFrame) -> DataFrame:
    """Stays of a patient that share a day, directly or through other stays, merged into one episode.

    Stays are first reduced to one row per patient, admission day and hospital, which bounds
    what one patient brings to the running maximum.
    """
    stays = (
        visits.where("patient_id IS NOT NULL AND discharge_date >= admission_date")
        .groupBy("patient_id", "admission_date", "hospital_id")
        .agg(F.max("discharge_date").alias("_end"), F.count(F.lit(1)).alias("_n"))
    )
    by_day = Window.partitionBy("patient_id").orderBy("admission_date", "hospital_id")
    reached = F.max("_end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = stays.withColumn("_reached", reached).withColumn(
        "_begin", F.when(F.col("_reached").isNull() | (F.col("admission_date") > F.col("_reached")), F.col("admission_date"))
    )
    return (
        begins.withColumn("start_date", F.max("_begin").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("patient_id", "start_date")
        .agg(F.max("_end").alias("end_date"), F.sum("_n").cast("bigint").alias("visits"),
             F.count_distinct("hospital_id").alias("hospitals"))
        .select("patient_id", "start_date", "end_date", F.datediff("end_date", "start_date").alias("days"), "visits", "hospitals")
    )


def abnormal_lab_followups(labs: DataFrame) -> DataFrame:
    """Each abnormal lab result with the patient's next result of the same test, and whether that was abnormal.

    Results at the same time count as one follow-up, abnormal if any of them is.
    """
    key = ["patient_id", "test_name"]
    labs = labs.where("patient_id IS NOT NULL AND test_name IS NOT NULL AND event_time IS NOT NULL")
    times = labs.groupBy(*key, "event_time").agg(F.max("abnormal_flag").alias("_abnormal"))
    later = next_in_order(times, key, _utc_day("event_time"), ["event_time", "_abnormal"], "_next").drop("_abnormal")
    time = F.col("_next.event_time")
    return labs.where("abnormal_flag").join(later, [*key, "event_time"], "left").select(
        "event_id", *key, "event_time", time.alias("followup_time"), F.col("_next._abnormal").alias("followup_abnormal"),
        ((F.unix_micros(time) - F.unix_micros("event_time")) / F.lit(3.6e9)).alias("hours_to_followup"),
    )


PATIENT_COLUMNS = ["first_name", "last_name", "dob", "sex", "blood_type"]
_VERSION_DDL = (
    "patient_id bigint, first_name string, last_name string, dob date, sex string, blood_type string, "
    "valid_from date, valid_to date, is_current boolean"
)


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored versions of patient records under `root`; empty before the first load."""
    found = published_locations(spark, root).get("patient_history")
    return spark.read.parquet(found) if found else spark.createDataFrame([], _VERSION_DDL)


def apply_patient_load(spark: SparkSession, root: str, patients: DataFrame, load_date: dt.date) -> DataFrame:
    """Add one daily load (one row per patient) to the stored history, and return the history.

    A new or changed patient gets a version from `load_date`, which ends the one before; others keep
    theirs. A second load of the same date corrects that date's versions, and an earlier date than the
    newest version's is refused. The new history is published once it is written whole, so a failed
    load leaves the old one.
    """
    history = patient_history(spark, root)
    newest = history.agg(F.max("valid_from")).first()[0]
    if newest is not None and load_date < newest:
        raise ValueError(f"a load of {load_date} comes after versions of {newest}")
    day = F.lit(load_date)
    load = patients.where("patient_id IS NOT NULL").select("patient_id", F.struct(*PATIENT_COLUMNS).alias("_new"))
    now = history.where("is_current").select("patient_id", F.struct(*PATIENT_COLUMNS).alias("_old"), "valid_from")
    both = now.join(load, "patient_id", "full")
    changed = F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))
    corrected = changed & F.col("valid_from").eqNullSafe(day)

    def version(values: str, start: Column, end: Column) -> Column:
        return F.struct(F.col(values).alias("v"), start.alias("valid_from"), end.cast("date").alias("valid_to"))

    kept = F.when(F.col("_old").isNotNull() & ~corrected, version("_old", F.col("valid_from"), F.when(changed, day)))
    added = F.when(changed, version("_new", day, F.lit(None)))
    versions = both.select("patient_id", F.explode(F.array_compact(F.array(kept, added))).alias("r")).select(
        "patient_id", "r.v.*", "r.valid_from", "r.valid_to", F.col("r.valid_to").isNull().alias("is_current")
    )
    folder = new_run_dir(f"{root.rstrip('/')}/patient_history")
    history.where("NOT is_current").unionByName(versions).write.parquet(folder)
    publish(spark, root, {"patient_history": folder})
    return spark.read.parquet(folder)
