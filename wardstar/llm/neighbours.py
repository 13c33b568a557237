"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are clustered around centroids, and each is put on the lists of all centroids about
as near as its nearest, so that those near a border are found from both sides. A query reads
only the lists whose centroids are at most a given ratio farther than its nearest. Centroids
are searched by a graph of their neighbours, held in memory.

Long lists are cut into blocks, and the queries on a list too, so a task compares blocks of
bounded size. Of identical vectors only as many are listed as a result can hold.

Every vector gets one more dimension that makes all lengths equal, after which the nearest
vectors are those with the largest inner product. Scores are taken on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.sources.layers import job_dir

#: Vectors that centroids are fitted to, most centroids, and rows of a block.
SAMPLE = 20_000
MOST_LISTS = 4_096
BLOCK = 4_096
#: A vector is on at most so many lists, whose centroids are at most so much farther than its nearest.
COPIES, BORDER = 4, 1.03
#: A query reads at most so many lists, whose centroids are at most so much farther than its nearest.
READ, REACH = 512, 1.13
#: Lists that a query reads however far they are.
LEAST = 6
_LINKS, _STEP = 16, 16


class Centroids:
    """Centroids and, for each, its nearest others.

    Far groups of centroids have no links to each other, so searches start from as many
    centroids as it takes for every other to be a neighbour of one.
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        self.squares = (self.points**2).sum(axis=1)
        near = np.argsort(self.squares - 2 * self.points @ self.points.T, axis=1)
        self.links = near[:, : _LINKS + 1]
        doors, linked = [], np.zeros(len(points), bool)
        for k in range(len(points)):
            if not linked[k]:
                doors.append(k)
                linked[self.links[k]] = True
        self.doors = np.array(doors)

    def _distances(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        dots = np.einsum("nd,ncd->nc", x, self.points[ids])
        return np.sqrt(np.maximum(0, (x**2).sum(axis=1)[:, None] + self.squares[ids] - 2 * dots))

    def near(self, x: np.ndarray, most: int, ratio: float, least: int = 1) -> list[np.ndarray]:
        """For each row, up to `most` centroids at most `ratio` times as far as the nearest, nearest first.

        The `least` nearest are taken at any distance. From centroids in all parts of the graph, the nearest not yet followed are
        followed to their neighbours until all within the ratio have been.
        """
        ids = np.tile(self.doors, (len(x), 1))
        far, followed = self._distances(x, ids), np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, : max(most, _STEP)]
            ids, far, followed = (np.take_along_axis(a, order, 1) for a in (ids, far, followed))
            close = np.isfinite(far) & ((far <= ratio * far[:, :1]) | (np.arange(far.shape[1]) < least))
            left = ~followed & close
            if not left.any():
                keep = np.arange(ids.shape[1]) < most
                return [row[ok & keep] for row, ok in zip(ids, close, strict=True)]
            step = np.argsort(~left, axis=1, kind="stable")[:, :_STEP]
            taken = np.take_along_axis(left, step, 1)
            new = np.where(taken[:, :, None], self.links[np.take_along_axis(ids, step, 1)], ids[:, :1, None]).reshape(len(x), -1)
            np.put_along_axis(followed, step, taken | np.take_along_axis(followed, step, 1), 1)
            ids, far = np.concatenate([ids, new], axis=1), np.concatenate([far, self._distances(x, new)], axis=1)
            followed = np.concatenate([followed, np.zeros(new.shape, bool)], axis=1)
            order = np.argsort(ids, axis=1, kind="stable")
            ids, far, followed = (np.take_along_axis(a, order, 1) for a in (ids, far, followed))
            far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 0) -> Centroids:
    """k-means; a centroid without vectors moves to a random one."""
    rng = np.random.default_rng(seed)
    points = sample[rng.permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([((points**2).sum(axis=1) - 2 * part @ points.T).argmin(axis=1) for part in np.array_split(sample, max(1, len(sample) // 2000))])
        counts = np.bincount(nearest, minlength=len(points))
        order, heads = np.argsort(nearest, kind="stable"), np.cumsum(counts) - counts
        points[counts > 0] = np.add.reduceat(sample[order], heads[counts > 0]) / counts[counts > 0, None]
        points[counts == 0] = sample[rng.integers(len(sample), size=(counts == 0).sum())]
    return Centroids(points)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _level(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors scaled and extended to length 1: with what each lacks to `longest`, or for queries with nothing."""
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    if longest is None:
        return np.append(vectors / size, np.zeros_like(size), axis=1).astype(np.float32)
    return np.append(vectors / longest, np.sqrt(np.maximum(0, 1 - (size / longest) ** 2)), axis=1).astype(np.float32)


def _listed(centroids: Centroids, longest: float | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    reach = (READ, REACH, LEAST) if longest is None else (COPIES, BORDER)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = batch.slice(k, 256)
                lists = centroids.near(_level(_matrix(rows["embedding"], np.float64), longest), *reach)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([x.tolist() for x in lists], pa.list_(pa.int32()))], ["vec_id", "embedding", "lists"])

    return listed


def _compare(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nearest vectors of a block for each query of a block."""

    def compared(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(vectors):
            asked, held = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            x, y = _matrix(queries["embedding"], np.float64), _matrix(vectors["embedding"], np.float64)
            for k in range(0, len(x), 256):
                dots = x[k : k + 256] @ y.T
                dots[asked[k : k + 256, None] == held] = -np.inf
                last = np.partition(dots, -min(count, len(y)), axis=1)[:, -min(count, len(y))]
                # Equal vectors get equal scores by summing each pair alike; the margin covers rounding above.
                row, col = np.nonzero((dots >= last[:, None] - 1e-9 * np.abs(last[:, None])) & np.isfinite(dots))
                score = np.concatenate([(x[k + a] * y[b]).sum(axis=1) for a, b in zip(*(np.array_split(z, len(row) // 50_000 + 1) for z in (row, col)), strict=True)])
                order = np.lexsort((held[col], -score, row))
                row, col, score = row[order], col[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = place < count
                found.append((asked[k + row[best]], held[col[best]], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compared


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part: finite, not zero, and of the commonest length."""
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & ok)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def _own(blocks: str) -> Column:
    """The block that a row belongs to."""
    return F.pmod(F.xxhash64("vec_id"), F.col(blocks).cast("long"))


def _each(blocks: str) -> Column:
    """One row for every block."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks).cast("long") - 1))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the `count` vectors with the largest inner product for each query.

    `vectors` has vec_id (integer, unique) and embedding; `is_query` picks the
    queries, which are compared with all rows but themselves. Rank counts from 1;
    ties go to the smaller vec_id. Vectors that are NULL or zero or hold NULL or
    non-finite numbers take no part.
    """
    folder = job_dir(vectors.sparkSession, "neighbours")
    usable(vectors).write.parquet(f"{folder}/vectors")
    rows = vectors.sparkSession.read.parquet(f"{folder}/vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not n:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(chance < SAMPLE / n).select("embedding").toArrow() if n > SAMPLE else rows.select("embedding").toArrow()
    centroids = fit_centroids(_level(_matrix(sample["embedding"], np.float64), longest), min(MOST_LISTS, math.ceil(n**0.5 / 2)))
    # A result can hold `count` identical vectors, and one more may be the query itself.
    same = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.withColumn("copy", same).where(F.col("copy") <= count + 1).select("vec_id", "embedding")
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, embedding {rows.schema['embedding'].dataType.simpleString()}, lists array<int>"
    for name, part, longer in (("listed", distinct, longest), ("asked", rows.where(is_query), None)):
        part.mapInArrow(_listed(centroids, longer), schema).select("vec_id", "embedding", F.explode("lists").alias("list")).write.parquet(f"{folder}/{name}")
    listed, asked = (vectors.sparkSession.read.parquet(f"{folder}/{name}") for name in ("listed", "asked"))
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = sizes.join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "list")
    # One row for each list, of which there are at most MOST_LISTS.
    listed, asked = (x.join(F.broadcast(sizes), "list") for x in (listed, asked))
    listed = listed.select("list", _own("blocks").alias("block"), _each("query_blocks").alias("query_block"), F.col("vec_id").cast("long"), "embedding")
    asked = asked.select("list", _each("blocks").alias("block"), _own("query_blocks").alias("query_block"), F.col("vec_id").cast("long"), "embedding")
    keys = ["list", "block", "query_block"]
    pairs = asked.groupBy(keys).cogroup(listed.groupBy(keys)).applyInArrow(_compare(count), "query_id long, vec_id long, score double")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
