"""Alerts for patients whose oxygen saturation stays low over consecutive readings.

A stream over the stored events keeps, as its state, the readings of each patient and UTC day.
Whenever readings of a day arrive, however late, it writes that day's runs of low readings
anew. Readers take the newest version of each day and join runs that go on over midnight, so
alerts already raised are corrected. No patient's readings are sorted in one task: across days,
only the runs that touch a day's first or last reading are compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardstar.functions import utc_date
from wardstar.operators.dedup import latest_row_per_key
from wardstar.plans import events
from wardstar.streaming.ingest import BATCH_COLUMN, STORED_DDL, EventTables, read_or_empty, start_with_state

DAY = ["patient_id", "day"]
#: Percent of oxygen saturation below which a reading is low.
LOW_PCT = 92
#: Low readings further apart don't belong together. Runs are joined over one midnight, so at most a day.
MAX_GAP = dt.timedelta(hours=24)
RUNS_DDL = (
    "patient_id bigint, day date, runs array<struct<first: struct<event_time: timestamp, event_id: string>, "
    "last_low_at: timestamp, readings: bigint, lowest_spo2_pct: int, begins: boolean, ends: boolean>>"
)


def day_runs(readings: DataFrame, low_pct: int = LOW_PCT) -> DataFrame:
    """The runs of low readings in each patient's day, an empty list where none is low.

    `begins` and `ends` tell whether no other reading comes before or after the run on that day.
    """
    low = F.col("spo2_pct") < low_pct
    day = Window.partitionBy(*DAY)
    others = F.count(F.when(~low, 1))
    earlier = others.over(day.orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, 0))
    first = F.min(F.when(low, F.struct("event_time", "event_id"))).alias("first")
    runs = readings.withColumns({"_earlier": earlier, "_all": others.over(day)}).groupBy(*DAY, "_earlier", "_all").agg(
        first, F.max(F.when(low, F.col("event_time"))).alias("last_low_at"), F.count(F.when(low, 1)).alias("readings"),
        F.min("spo2_pct").alias("lowest_spo2_pct"),
    )
    run = F.struct("first", "last_low_at", "readings", "lowest_spo2_pct",
                   (F.col("_earlier") == 0).alias("begins"), (F.col("_earlier") == F.col("_all")).alias("ends"))
    return runs.groupBy(*DAY).agg(F.collect_list(F.when(F.col("readings") > 0, run)).alias("runs"))


def alerts(days: DataFrame) -> DataFrame:
    """One row per run of two or more low readings, from the runs of each day."""
    runs = days.select("patient_id", F.explode("runs").alias("r")).select("patient_id", "r.*")
    by_time = Window.partitionBy("patient_id").orderBy("first")
    before = F.lag(F.when(F.col("ends"), F.col("last_low_at"))).over(by_time)
    goes_on = F.col("begins") & (F.col("first.event_time") <= before + F.lit(MAX_GAP))
    at_midnight = runs.where("begins OR ends").withColumn("_new", F.when(goes_on, 0).otherwise(1))
    joined = (
        at_midnight.withColumn("_run", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("patient_id", "_run")
        .agg(F.min("first").alias("first"), F.max("last_low_at").alias("last_low_at"),
             F.sum("readings").alias("readings"), F.min("lowest_spo2_pct").alias("lowest_spo2_pct"))
        .drop("_run")
    )
    within = runs.where("NOT begins AND NOT ends").select(joined.columns)
    return joined.unionByName(within).where("readings >= 2").select(
        F.col("first.event_id").alias("first_event_id"), "patient_id", F.col("first.event_time").alias("started_at"),
        "last_low_at", "readings", "lowest_spo2_pct",
    )


def refresh_low_oxygen(spark: SparkSession, tables: EventTables, root: str, low_pct: int = LOW_PCT) -> None:
    """Takes in the events stored since the last call with the same `root`, and corrects the days that they touch."""
    # Should ingestion retry a batch, equal files replace those listed here, and a set takes equal readings once.
    stored = spark.readStream.schema(STORED_DDL).option("ignoreMissingFiles", "true").parquet(f"{tables.events}/{BATCH_COLUMN}=*")
    vitals = events.typed_events(stored, "vital_sign").where("spo2_pct IS NOT NULL")
    reading = F.struct("event_time", "event_id", "spo2_pct")
    days = vitals.groupBy("patient_id", utc_date("event_time").alias("day")).agg(F.collect_set(reading).alias("readings"))

    def write_days(changed: DataFrame, batch: int) -> None:
        readings = changed.select(*DAY, F.explode("readings").alias("r")).select(*DAY, "r.*")
        day_runs(readings, low_pct).write.mode("overwrite").parquet(f"{root}/days/{BATCH_COLUMN}={batch:012d}")

    writer = days.writeStream.outputMode("update").foreachBatch(write_days).option("checkpointLocation", f"{root}/checkpoint")
    start_with_state(spark, writer.trigger(availableNow=True)).awaitTermination()


def read_low_oxygen_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as of the last refresh."""
    return alerts(latest_row_per_key(read_or_empty(spark, f"{root}/days", RUNS_DDL), DAY, [BATCH_COLUMN]))
