"""Hard negatives: rows of other labels that score almost as high for an anchor as its positives.

Scores are exact inner products of whole numbers. Several rows share one wide number: their
components, raised to be positive, lie in separate fields of bits, wide enough for any sum of
products. One multiplication per component of an anchor then serves all these rows, and the
fields of the sum are their scores. The wide numbers are held as doubles, which are exact up
to 53 bits and which matrix products handle fastest, or as unbounded integers where 53 bits
don't hold a field.

Anchors and rows are compared in blocks: a task gets a block of each, and passes on only as
many rows per anchor as a result can hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.vectors import finite, matrix, steps
from wardstar.sources.layers import job_dir

#: Rows and anchors of a block, at most on average, and least number of blocks of rows.
ROWS, ANCHORS, LEAST = 32_768, 4_096, 24
#: Scores that a task holds at once.
AT_ONCE = 2_000_000
_EXACT = 53
_NONE = np.iinfo(np.int64).min


def _size(vectors: np.ndarray) -> int:
    return max(1, -int(vectors.min()), int(vectors.max()))


class PackedRows:
    """Whole-number vectors, several to each wide number, for products with other vectors."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        """`anchors` are all that will be asked about; they and the rows determine how wide a field must be."""
        if 8 * rows.shape[1] * _size(rows) * _size(anchors) >= 1 << 63:
            raise ValueError("the vectors are too long for scores of 64 bits")
        self.count, self.low, self.anchor_low = len(rows), rows.min(), anchors.min()
        raised = rows - self.low
        largest = int((anchors - self.anchor_low).sum(axis=1).max()) * int(raised.max())
        self.width = max(1, largest.bit_length())
        self.fields = max(1, _EXACT // self.width)
        self.kind = np.float64 if self.width <= _EXACT else object
        self.each = math.ceil(len(rows) / self.fields)
        parts = np.zeros((self.fields * self.each, rows.shape[1]), np.int64)
        parts[: len(rows)] = raised
        places = [1 << self.width * k for k in range(self.fields)]
        self.packed = sum(part.astype(self.kind) * place for part, place in zip(np.split(parts, self.fields), places, strict=True)).T
        # What raising the components adds to a product, but for the anchor's share.
        self.added = self.anchor_low * raised.sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor with every row."""
        sums = ((anchors - self.anchor_low).astype(self.kind) @ self.packed).astype(np.int64)
        fields = [sums >> self.width * k & (1 << self.width) - 1 for k in range(self.fields)] if self.fields > 1 else [sums]
        return np.concatenate(fields, axis=1)[:, : self.count] + self.added + self.low * anchors.sum(axis=1)[:, None]


def _first(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest scores of each row; ties go to the earlier column."""
    last = np.partition(scores, -min(count, scores.shape[1]), axis=1)[:, -min(count, scores.shape[1])]
    row, col = np.nonzero((scores >= last[:, None]) & (scores > _NONE))
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[best], col[best]


def _compare(names: list[str], pick: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Calls `pick` with some anchors of a block at a time, all rows of a block, and the scores of both."""

    def compared(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * len(names)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("vec_id")
            asked = matrix(anchors["x"], np.int64)
            packed = PackedRows(matrix(rows["x"], np.int64), asked)
            step = max(1, AT_ONCE // len(rows))
            for k in range(0, len(asked), step):
                found += pick(anchors.slice(k, step), rows, packed.scores(asked[k : k + step]))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compared


def _pick_positives(count: int) -> Callable:
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> list[tuple]:
        ids, other = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        fits = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) & (ids[:, None] != other)
        a, b = _first(np.where(fits, scores, _NONE), count)
        return [(ids[a], other[b], scores[a, b])]

    return pick


def _pick_negatives(count: int, percent: int) -> Callable:
    def pick(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> list[tuple]:
        ids, other, found = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), []
        scores = np.where(anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy(), scores, _NONE)
        sizes = anchors["positives"].combine_chunks().value_lengths().to_numpy()
        starts, positives = np.cumsum(sizes) - sizes, anchors["positives"].combine_chunks().flatten()
        positive_ids, positive_scores = (positives.field(name).to_numpy() for name in ("vec_id", "score"))
        for k in range(sizes.max(initial=0)):
            has = np.flatnonzero(sizes > k)
            at = starts[has] + k
            most = positive_scores[at][:, None]
            least = -(-percent * most // 100)
            part = scores[has]
            a, b = _first(np.where((part >= least) & (part <= most), part, _NONE), count)
            found.append((ids[has[a]], positive_ids[at[a]], positive_scores[at[a]], other[b], part[a, b]))
        return found

    return pick


def _own(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, per_unit: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    `vectors` has vec_id and label (integers) and embedding, whose components are rounded down
    to whole numbers of 1/`per_unit`; `is_anchor` picks the anchors. Its positives are the
    `positives` other rows of its label with the highest inner products; its negatives the
    `negatives` highest rows of other labels that score at least `percent` percent of the positive's
    score, and no more than it. Rank counts from 1; ties go to the smaller vec_id.

    Rows without a vec_id or label, or with a vector that `vectors.finite` leaves out, take no part.
    Of rows with one vec_id the one with the smallest label, then vector, counts. An anchor
    whose label has no other row has no positives and is absent, as is a positive without negatives.
    Raises if scores might not fit in 64 bits.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "negatives")
    rows = finite(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")).withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), steps("embedding", per_unit).alias("x"), "anchor").alias("row"))
    rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    n, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(LEAST, math.ceil(n / ROWS)), max(1, math.ceil(asked / ANCHORS))
    keys = ["anchor_block", "row_block"]
    held = rows.select("vec_id", "label", "x", _each(anchor_blocks).alias("anchor_block"), _own(row_blocks).alias("row_block")).groupBy(keys)

    def compare(anchors: DataFrame, names: list[str], pick: Callable) -> DataFrame:
        anchors = anchors.select("*", _own(anchor_blocks).alias("anchor_block"), _each(row_blocks).alias("row_block"))
        return anchors.groupBy(keys).cogroup(held).applyInArrow(_compare(names, pick), ", ".join(f"{name} long" for name in names))

    anchors = spark.read.parquet(f"{folder}/rows").where("anchor").select("vec_id", "label", "x")
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    found = compare(anchors, ["anchor_id", "vec_id", "score"], _pick_positives(positives)).withColumn("rank", best).where(F.col("rank") <= positives)
    found.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")).write.parquet(f"{folder}/positives")  # at most `positives` each
    anchors = anchors.join(spark.read.parquet(f"{folder}/positives").withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    best = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = compare(anchors, names, _pick_negatives(negatives, percent)).withColumn("rank", best).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

