"""Data-quality checks as DataFrames of offending values.

Every check returns the offending rows or values; an empty result means the
check passes. Checks of one kind over many tables are evaluated together: the
tested columns of every table are stacked into one (test, value) DataFrame,
so the whole family costs one shuffle instead of one per table. Values are
first reduced to one row per distinct (test, value) with a partial
aggregate, so a value that fills a third of a table moves once per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class KeyCheck:
    """A single-column key to profile: `test` labels it in the output."""

    test: str
    df: DataFrame
    column: str


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Values of `child.column` that must exist in `parent.key`."""

    test: str
    child: DataFrame
    column: str
    parent: DataFrame
    key: str


def key_profiles(checks: Sequence[KeyCheck]) -> DataFrame:
    """Per test: distinct non-NULL values occurring more than once, the rows holding them, and NULL rows.

    Columns: test, duplicated_values, duplicated_rows, null_rows (zeros included).
    """
    stacked = union_all(
        [c.df.select(F.lit(c.test).alias("test"), F.col(c.column).cast("string").alias("v")) for c in checks]
    )
    per_value = stacked.groupBy("test", "v").agg(F.count(F.lit(1)).alias("n"))
    dup = F.col("v").isNotNull() & (F.col("n") > 1)
    return per_value.groupBy("test").agg(
        F.count(F.when(dup, F.lit(1))).alias("duplicated_values"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicated_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def orphans(checks: Sequence[ForeignKeyCheck]) -> DataFrame:
    """Per test: non-NULL child values absent from the parent key, with the child rows holding them.

    Columns: test, fk_value (bigint), row_count. Each table is read once, for all its keys. Values of
    children and parents are counted together, per parent key, so nothing is joined and no keys are broadcast.
    """
    # Per parent key, its tests: a value counts at the place of its test, or at 0 if it is the parent's.
    tests: dict[tuple[int, str], list[str]] = {}
    columns: dict[int, tuple[DataFrame, list[tuple[int, int, str]]]] = {}
    for c in checks:
        parent = (id(c.parent), c.key)
        if parent not in tests:
            columns.setdefault(id(c.parent), (c.parent, []))[1].append((len(tests), 0, c.key))
        names = tests.setdefault(parent, [])
        names.append(c.test)
        columns.setdefault(id(c.child), (c.child, []))[1].append(([*tests].index(parent), len(names), c.column))

    def values(df: DataFrame, found: list[tuple[int, int, str]]) -> DataFrame:
        rows = [F.struct(F.lit(parent).alias("parent"), F.lit(place).alias("place"), F.col(c).cast("bigint").alias("fk_value")) for parent, place, c in found]
        return df.select(F.inline(F.array(*rows))).where("fk_value IS NOT NULL")

    places = range(1, max(map(len, tests.values())) + 1)
    counts = union_all([values(*x) for x in columns.values()]).groupBy("parent", "fk_value").agg(
        F.count_if(F.col("place") == 0).alias("known"), *[F.count_if(F.col("place") == k).alias(f"n{k}") for k in places]
    )
    name = F.array(*[F.array(*map(F.lit, names)) for names in tests.values()])[F.col("parent")]
    missing = counts.where("known = 0").select("parent", "fk_value", F.posexplode(F.array(*[f"n{k}" for k in places])).alias("place", "row_count"))
    return missing.where("row_count > 0").select(F.get(name, F.col("place")).alias("test"), "fk_value", "row_count")


def unaccepted(df: DataFrame, col: str, accepted: list[str]) -> DataFrame:
    """Non-NULL values outside `accepted`, with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicated_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL key values (all columns non-NULL) that occur more than once, with their row count."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
