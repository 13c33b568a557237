"""One row per key.

Staging keeps one whole row per key. The survivor is the smallest row in
column order (NULLs first), which makes reruns deterministic. Leaving out the
last columns of a table therefore leaves the same values in the others. The
choice is an aggregate, so every map task first
reduces its own rows to one per key before the shuffle. A key that holds a
third of all rows (the NULL key, or a hot id) therefore moves one row per
map task, not a third of the table into one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def first_row_per_key(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep one whole row per key value; NULL keys form one group."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias(_ROW))
        .select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])
    )


def latest_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest `order` values (ties: the greatest row).

    Like `first_row_per_key` this is a partial aggregate, so a hot key is
    reduced on the map side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *rest)).alias(_ROW))
        .select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def earliest_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest `order` values (ties: the smallest row)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order, *rest)).alias(_ROW))
        .select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )
