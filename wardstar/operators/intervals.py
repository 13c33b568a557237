"""Operators over date intervals (stays) without pairing rows inside a group.

Stays are turned into per-day rows or per-day change points, so the join and
aggregation keys include a date. A patient or hospital holding a large share
of the rows is then spread over as many keys as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def key_to_date(key: Column | str) -> Column:
    """Date of an integer yyyymmdd key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def stay_days(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """One row per day of [start, end] for each row (both ends included).

    Rows whose end is NULL or precedes start produce no rows; the output size
    is the total length of the stays.
    """
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start))).withColumn(
        out, F.explode(F.sequence(F.col(start), F.col(end)))
    )


def occupancy_by_day(df: DataFrame, group: str, start: str, end: str, out_day: str, out_count: str) -> DataFrame:
    """Rows in progress per (group, day), from change points.

    Each row contributes +1 on its start day and -1 on the day after its end,
    so the work before the final expansion is two rows per input row,
    whatever the stay lengths. Deltas are summed per (group, day) with a
    partial aggregate, then a running sum per group over its change days
    (at most one row per distinct day) gives the count, which is expanded to
    every day until the next change.
    """
    bounds = df.select(F.col(group).alias("_g"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    deltas = bounds.select("_g", F.col("_s").alias("_d"), F.lit(1).alias("_delta")).unionByName(
        bounds.select("_g", F.date_add("_e", 1).alias("_d"), F.lit(-1).alias("_delta"))
    )
    changes = deltas.groupBy("_g", "_d").agg(F.sum("_delta").alias("_delta"))
    w = Window.partitionBy("_g").orderBy("_d")
    running = changes.select(
        "_g",
        "_d",
        F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
        F.lead("_d").over(w).alias("_next"),
    )
    return running.where((F.col("_n") > 0) & F.col("_next").isNotNull()).select(
        F.col("_g").alias(group),
        F.explode(F.sequence(F.col("_d"), F.date_sub("_next", 1))).alias(out_day),
        F.col("_n").cast("bigint").alias(out_count),
    )
