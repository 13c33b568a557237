"""Approximate distinct counts that are exact for small groups.

A theta sketch of 2**14 entries per group keeps every value until it is full,
so small groups are counted exactly and larger ones to about 1%. Sketches
merge, so each map task sends one sketch per group, not the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_group(
    df: DataFrame, group: str, value: str, out: str, lg_entries: int = 14, extra_aggs: list | None = None
) -> DataFrame:
    """Per group: approximate count of distinct non-NULL `value`, exact below half of 2**lg_entries values."""
    count = F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries))
    return df.groupBy(group).agg(*(extra_aggs or []), F.coalesce(count, F.lit(0)).cast("bigint").alias(out))
