"""Toxicity of each document by a linear classifier over character n-grams.

A feature is whether a hashed n-gram occurs in a text. Its value is the naive Bayes
log-count ratio: how much more often toxic texts hold it than others do. A logistic
regression learns how much to trust each of these values, so words that mark toxic texts
count at once, and the regression only corrects them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.sources.layers import job_dir

#: Bytes in an n-gram, bits of a feature's number, bytes of text whose n-grams are made at once.
SIZES = (4,)
BITS = 20
AT_ONCE = 2 << 20
#: Features that a classifier keeps: those that tell most between the classes. This and `SIZES` had
#: the least loss in a cross-validation over training rows.
FEATURES = 3_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Classifier:
    """`weights` of all features, 0 for those that don't count, and the bias."""

    weights: np.ndarray
    bias: float


def features(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Feature numbers of a text's n-grams of `size` bytes, in order; a space is put at either end."""
    data = _LOWER[np.frombuffer(b" " + text + b" " + bytes(8), np.uint8)]
    data[(data >= 9) & (data <= 13)] = 0x20
    n = len(data) - 8 - size + 1
    mask = np.uint64((1 << 8 * size) - 1)
    for k in range(0, n, AT_ONCE):
        eight = np.lib.stride_tricks.sliding_window_view(data[k : min(n, k + AT_ONCE) + 7], 8)
        grams = np.ascontiguousarray(eight).view(np.uint64).ravel() & mask
        yield ((grams + np.uint64(size)) * _SPREAD >> np.uint64(64 - BITS)).astype(np.int32)


def _telling(counts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that tell most between the classes, and their log-count ratios, from how many documents of each hold them."""
    seen = (counts + 1) / (documents[:, None] + 2)
    ratio = np.log(seen[1] / seen[0])
    telling = np.abs(ratio) * np.abs(seen[1] - seen[0]) ** 0.5 * (counts.sum(axis=0) >= 3)
    best = np.sort(np.argpartition(-telling, FEATURES)[:FEATURES])
    return best, ratio[best]


def _prior(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def fit(rows: list[np.ndarray], toxic: np.ndarray, share: float) -> Classifier:
    """Fits to the distinct features of some texts and their labels; `share` of all texts are toxic.

    Without texts of both classes, every score is `share`.
    """
    if len(np.unique(toxic)) < 2:
        return Classifier(np.zeros(1 << BITS, np.float32), _prior(share))
    counts = np.zeros((2, 1 << BITS))
    for row, label in zip(rows, toxic, strict=True):
        counts[label, row] += 1
    best, ratio = _telling(counts, np.bincount(toxic, minlength=2))
    return _fit_telling([np.searchsorted(best, row[np.isin(row, best)]) for row in rows], toxic, share, best, ratio)


def _fit_telling(held: list[np.ndarray], toxic: np.ndarray, share: float, best: np.ndarray, ratio: np.ndarray, steps: int = 300, penalty: float = 1e-2) -> Classifier:
    """Fits to the places in `best` of the features that each text holds."""
    at, row = np.concatenate(held), np.repeat(np.arange(len(held)), [len(x) for x in held])
    weight, bias, balance = np.zeros(len(best)), 0.0, np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    mean, spread = np.zeros(len(best) + 1), np.zeros(len(best) + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(row, (weight * ratio)[at], len(held)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * balance / len(held)
        grad = np.append(np.bincount(at, error[row], len(best)) * ratio + penalty * weight / len(best) ** 0.5, error.sum())
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        weight, bias = weight - move[:-1], bias - move[-1]
    weights = np.zeros(1 << BITS, np.float32)
    weights[best] = weight * ratio
    return Classifier(weights, bias + _prior(share))


def score(classifier: Classifier, text: bytes) -> float:
    """Probability that a text is toxic."""
    total, weights = classifier.bias, classifier.weights
    for size in SIZES:
        found = [np.unique(x[weights[x] != 0]) for x in features(text, size)]
        if found:
            total += float(weights[np.unique(np.concatenate(found))].sum(dtype=np.float64))
    return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _distinct(text: bytes | None) -> np.ndarray:
    parts = [np.unique(x) for size in SIZES for x in features(text or b"", size)]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the partition's texts of each class hold each feature; the number past the last stands for all texts."""
    counts = np.zeros((2, (1 << BITS) + 1), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            counts[label, _distinct(text.as_py())] += 1
            counts[label, -1] += 1
    toxic, feature = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int32()), pa.array(feature, pa.int32()), pa.array(counts[toxic, feature])], ["toxic", "feature", "n"])


def _hold(best: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Which of the features `best` each text holds, as their places there."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(best, _distinct(text.as_py()))).astype("<i4").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch["toxic"]], ["held", "toxic"])

    return held


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 1750) -> Classifier:
    """Fits to about `per_class` labelled documents of each class, picked by the hash of their doc_id.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1; other rows are
    ignored). What reaches the driver is bounded, however long the texts: a count for each
    feature and class, and for each of these documents at most `FEATURES` places.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    toxic_share = counts.get(1, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return fit([], np.zeros(0, np.int64), toxic_share)
    share = F.when(F.col("toxic") == 1, per_class / counts[1]).otherwise(per_class / counts[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30) < share).select("doc_id", "toxic")
    # As many rows as the sample, whatever the size of the corpus.
    rows = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    path = f"{job_dir(docs.sparkSession, 'toxicity')}/sample"
    rows.write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    found = rows.mapInArrow(_count, "toxic int, feature int, n long").groupBy("toxic", "feature").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros((2, (1 << BITS) + 1))
    held[found["toxic"].to_numpy(), found["feature"].to_numpy()] = found["n"].to_numpy()
    if not held[:, -1].all():
        return fit([], np.zeros(0, np.int64), toxic_share)
    best, ratio = _telling(held[:, :-1], held[:, -1])
    found = rows.mapInArrow(_hold(best), "held binary, toxic int").toArrow()
    found = sorted(zip(found["held"].to_pylist(), found["toxic"].to_pylist(), strict=True))
    return _fit_telling([np.frombuffer(x, "<i4") for x, _ in found], np.array([y for _, y in found], np.int64), toxic_share, best, ratio)


def rate(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) of every row of `docs` by its whole text. A NULL text is scored as an empty one."""

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], b"")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([score(classifier, x.as_py()) for x in texts], pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(rated, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """The documents whose labels are kept from training, to measure on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    classifier = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return rate(docs, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
