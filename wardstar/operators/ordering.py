"""Positions and successors within a key, without sorting a whole key in one task.

A key's rows are cut into blocks that follow the order (days, for example).
Each (key, block) is sorted on its own; what crosses blocks is carried by one
summary row per block. Keys and blocks must not be NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_in_order(df: DataFrame, keys: list[str], block: Column, order: list[str], out: str) -> DataFrame:
    """Adds `out`: 1, 2, 3... per key along `order`, along which `block` never falls."""
    rows = df.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order))
    return rows.withColumn("_place", place).join(before, [*keys, "_block"]).select(
        *df.columns, (F.col("_before") + F.col("_place")).cast("bigint").alias(out)
    )


def next_in_order(df: DataFrame, keys: list[str], block: Column, values: list[str], out: str) -> DataFrame:
    """Adds `out`: the struct of `values` of the key's next row in their order, NULL for its last row."""
    rows = df.withColumn("_block", block).withColumn("_own", F.struct(*values))
    firsts = (
        rows.groupBy(*keys, "_block").agg(F.min("_own").alias("_first"))
        .select(*keys, "_block", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block")).alias("_later"))
    )
    within = F.lead("_own").over(Window.partitionBy(*keys, "_block").orderBy("_own"))
    return rows.withColumn("_within", within).join(firsts, [*keys, "_block"]).select(
        *df.columns, F.coalesce("_within", "_later").alias(out)
    )
