"""Whitening: vectors turned and scaled so that their components are uncorrelated and vary equally.

A corpus repeats some vectors very often. Identical vectors are grouped first, with their
number, so that sums, covariance and the whitened values are worked out once for each distinct
vector; the values are then joined back to all rows. A vector counts in the fit once, or as
often as it occurs.

Each task multiplies its own centred vectors, and only the products' sums leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.vectors import finite, matrix, steps
from wardstar.sources.layers import job_dir

#: Rows of one vector that are joined in one task. A vector is treated as frequent if it has more rows
#: than this and more than a thousandth of all, so at most a thousand vectors are.
TOGETHER = 10_000


@dataclass(frozen=True)
class Spread:
    """Weighted moments of vectors: total weight, sum in each dimension, covariance (divided by the weight)."""

    n: int
    sums: list
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """What was fitted: moments, and the unit directions (rows) with their variances, largest first."""

    spread: Spread
    directions: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Share of the total variance that lies along each direction."""
        return (self.variances / np.trace(self.spread.covariance)).tolist()


def _products(mean: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The partition's weighted sum of products of centred components, one row per pair of dimensions."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = matrix(batch["x"], np.float64) - mean
                total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        a, b = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])], ["a", "b", "product"])

    return summed


def spread(vectors: DataFrame) -> Spread | None:
    """Moments of `vectors` (x, weight long); None without rows. Sums of whole numbers are exact."""
    parts = vectors.select("weight", F.posexplode("x").alias("at", "value"))
    sums = parts.groupBy("at").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("value")).alias("sum"))
    found = sorted(sums.collect())  # one row for each dimension
    if not found:
        return None
    n, totals = found[0]["n"], [r["sum"] for r in found]
    mean = np.array([total / n for total in totals])
    products = vectors.select("x", "weight").mapInArrow(_products(mean), "a int, b int, product double")
    covariance = np.zeros((len(mean), len(mean)))
    for a, b, product in products.groupBy("a", "b").agg(F.sum("product")).collect():  # one row for each two dimensions
        covariance[a, b] = covariance[b, a] = product / n
    return Spread(n, totals, covariance)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The `components` directions in which `vectors` (x, weight) vary most; None without rows.

    Directions without variance can't be scaled and are left out. A direction's sign is
    such that its largest entry is positive.
    """
    moments = spread(vectors)
    if moments is None:
        return None
    variances, directions = np.linalg.eigh(moments.covariance)
    variances, directions = variances[::-1][:components], directions.T[::-1][:components]
    kept = variances > max(0.0, variances[0]) * len(moments.sums) * np.finfo(float).eps
    variances, directions = variances[kept], directions[kept]
    largest = np.abs(directions).argmax(axis=1)
    return Whitening(moments, directions * np.sign(directions[np.arange(len(directions)), largest])[:, None], variances)


def _whitened(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    mean = np.array([total / model.spread.n for total in model.spread.sums])
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix(batch["x"], np.float64) - mean) @ scaled if len(batch) else np.zeros((0, scaled.shape[1]))
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return whitened


def whiten(vectors: DataFrame, components: int, by_count: bool = False) -> tuple[DataFrame, Whitening | None, float]:
    """Adds to `vectors` (vec_id, x: array of numbers, others) the column whitened, an array of `components` doubles.

    Also returns the fit, and the largest entry by which the covariance of the whitened
    distinct vectors differs from the identity. With `by_count` a vector weighs as much as
    it has rows, else 1.

    All x must be of one length and without NULLs (see `vectors.finite`). Repeated rows stay,
    and equal vectors get equal values. Columns named whitened or block are replaced. The arrays are shorter where
    vectors vary in fewer directions, and empty where all are the same.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "whitening")
    counted = vectors.groupBy("x").agg(F.count("*").alias("copies"))
    counted.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    model = fit(distinct, components)
    if model is None:
        return vectors.withColumn("whitened", F.array().cast("array<double>")), None, 0.0
    kind = distinct.schema["x"].dataType.simpleString()
    distinct.mapInArrow(_whitened(model), f"x {kind}, copies long, weight long, whitened array<double>").write.parquet(f"{folder}/whitened")
    values = spark.read.parquet(f"{folder}/whitened")
    after = spread(values.select(F.col("whitened").alias("x"), "weight"))
    error = float(np.abs(after.covariance - np.eye(len(after.sums))).max()) if after else 0.0

    # A frequent vector's rows are dealt over blocks, each of which gets its values.
    together = max(TOGETHER, distinct.agg(F.sum("copies")).first()[0] // 1000)
    blocks = F.ceil(F.col("copies") / together).cast("long")
    frequent = values.where(F.col("copies") > together).select("x", blocks.alias("block"))
    rows = vectors.drop("whitened", "block").join(F.broadcast(frequent), "x", "left")  # at most a thousand vectors
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.coalesce("block", F.lit(1).cast("long"))))
    values = values.select("x", "whitened", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)) - 1)).alias("block"))
    return rows.join(values, ["x", "block"]).drop("block"), model, error


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding, in steps of 1/256, along the four directions in which distinct ones vary most.

    One row per embedding and direction. `deviation` is the squared distance to the mean of
    the n distinct vectors, times n squared, in whole numbers.
    """
    vectors = finite(spark.read.parquet(f"{source_dir}/embeddings.parquet")).select("vec_id", steps("embedding", 256).alias("x"))
    rows, model, error = whiten(vectors, components=4)
    n, sums, explained = (model.spread.n, model.spread.sums, model.explained) if model else (0, [], [])
    apart = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda x, total: n * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>")[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
