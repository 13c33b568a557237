"""Shards of nearly equal size, in key order, by histogram sort.

The borders between shards are found before any row moves. Each round counts the exact bytes
and rows below evenly spaced candidate keys, on all partitions at once, and then looks more
closely only at the intervals that a border falls into, until each border is within the
tolerance or at a single key. Then the rows are exchanged once, to their final places.

Counts are exact, so a row's place in its shard is known from its place in its own range,
and a shard larger than a task should hold is sorted as several ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits by which a round narrows the keys: at most 4,096 counts at first, then 256 for each border.
FIRST_BITS, MORE_BITS = 12, 8
#: Bytes that one task sorts, on average.
RANGE_BYTES = 256 << 20
#: The smallest tie-breaker, of 12 bits: a border there is in front of all rows with its key.
FIRST_TIE = -2048


@dataclass(frozen=True, order=True)
class Border:
    """Rows with a smaller key are below it, and those with its key whose tie-breaker is smaller."""

    key: int
    tie: int = FIRST_TIE
    rows: int = 0
    size: int = 0


def _cells(counts: list[tuple[int, int, int]], start: tuple[int, int]) -> list[tuple[int, tuple[int, int], tuple[int, int]]]:
    """(cell, rows and size below it, rows and size up to its end), from counts in cell order."""
    found, (rows, size) = [], start
    for cell, n, held in sorted(counts):
        found.append((cell, (rows, size), (rows + n, size + held)))
        rows, size = rows + n, size + held
    return found


def find_borders(rows: DataFrame, parts: int, tolerance: float = 0.001, each: int = 1) -> list[Border]:
    """The borders that cut `rows` (key, tie: long; size: long) into `parts` of nearly equal size.

    Every `each`-th lies within `tolerance` of a part's mean size, or as near as the rows
    allow: next to one key's rows, or for a key that many rows share, within
    1/4096 of its tie-breakers. The others are at most half a part off, so that most follow from the first counts.
    """
    sums = F.count("*").alias("n"), F.sum("size").alias("held")
    low, high, total = rows.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if total is None:
        return [Border(0)] * (parts - 1)
    targets, done = {k: total * k / parts for k in range(1, parts)}, {}
    shift = max(0, (high - low).bit_length() - FIRST_BITS)
    counted = rows.groupBy(F.shiftright("key", shift).alias("cell")).agg(*sums).collect()
    # Per cell of the last round that borders fall into: these borders, and its finer counts.
    searched = [(list(targets), _cells([tuple(row) for row in counted], (0, 0)))]
    while True:
        inside: dict[int, list[int]] = {}
        starts = {}
        for borders, cells in searched:
            sizes = [below[1] for _, below, _ in cells]
            for k in borders:
                cell, below, upto = cells[max(0, bisect_right(sizes, targets[k]) - 1)]
                near = min((below, cell), (upto, cell + 1), key=lambda x: abs(x[0][1] - targets[k]))
                if abs(near[0][1] - targets[k]) <= (0.5 if k % each else tolerance) * total / parts:
                    done[k] = Border(near[1] << shift, FIRST_TIE, *near[0])
                else:
                    inside.setdefault(cell, []).append(k)
                    starts[cell] = below
        if not inside or not shift:
            break
        finer = max(0, shift - MORE_BITS)
        part = rows.where(F.shiftright("key", shift).isin(list(inside)))
        found: dict[int, list[tuple]] = {cell: [] for cell in inside}
        for row in part.groupBy(F.shiftright("key", finer).alias("cell")).agg(*sums).collect():
            found[row["cell"] >> (shift - finer)].append(tuple(row))
        searched = [(inside[cell], _cells(counts, starts[cell])) for cell, counts in found.items()]
        shift = finer
    if inside:  # borders among the rows of one key
        part = rows.where(F.col("key").isin(list(inside))).groupBy("key", F.shiftright("tie", 52).alias("cell")).agg(*sums).collect()
        found = {key: [] for key in inside}
        for row in part:
            found[row["key"]].append((row["cell"], row["n"], row["held"]))
        for key, ks in inside.items():
            cells = _cells(found[key], starts[key])
            edges = [(cells[0][1], Border(key, FIRST_TIE, *cells[0][1])), *((c[2], Border(key, c[0] + 1, *c[2])) for c in cells)]
            for k in ks:
                done[k] = min(edges, key=lambda x: abs(x[0][1] - targets[k]))[1]
    return [done[k] for k in sorted(done)]


def _range_of(key: Column, tie: Column, borders: list[Border], first: int = 0) -> Column:
    """How many borders a row is not below, by bisection."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    at = borders[middle]
    below = (key < at.key) | ((key == at.key) & (tie < at.tie))
    return F.when(below, _range_of(key, tie, borders[:middle], first)).otherwise(_range_of(key, tie, borders[middle + 1 :], first + middle + 1))


def shard(docs: DataFrame, key: str, size: Column, shards: int, tolerance: float = 0.001) -> DataFrame:
    """Adds to `docs` its shard (from 0) and slot (the place in the shard, from 0, without gaps).

    Shards follow the order of `key`, an integer column, and have nearly equal sums of
    `size`. Rows with one key are ordered by a hash of the whole row and may be split; a
    NULL key counts as the smallest. A single row larger than a shard leaves its
    neighbours smaller or empty. Columns named shard or slot are replaced.
    """
    names = [name for name in docs.columns if name not in ("shard", "slot")]
    docs = docs.select(names)
    least = docs.agg(F.min(key)).first()[0] or 0
    order = F.coalesce(F.col(key).cast("long"), F.lit(least).cast("long"))
    tie = F.xxhash64(*(F.col(f"`{name}`") for name in names))
    rows = docs.select(order.alias("key"), tie.alias("tie"), size.cast("long").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    each = max(1, math.ceil(total / shards / RANGE_BYTES))
    borders = find_borders(rows, shards * each, tolerance * each, each)
    before = [0, *(border.rows for border in borders)]
    before = F.array(*(F.lit(n - before[k - k % each]).cast("long") for k, n in enumerate(before)))
    part = _range_of(order, F.shiftright(tie, 52), borders)
    place = F.row_number().over(Window.partitionBy("__range").orderBy(order, tie))
    placed = docs.withColumn("__range", part).withColumn("__place", place)
    return placed.select(
        *(F.col(f"`{name}`") for name in names),
        F.floor(F.col("__range") / each).cast("int").alias("shard"),
        (F.col("__place") - 1 + before[F.col("__range")]).alias("slot"),
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; a document counts its text's bytes and 16 more."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    return shard(docs, "doc_id", size, 40).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
