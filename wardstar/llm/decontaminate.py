"""Benchmark passages in documents, found by a positional inverted index.

The index holds blocks of documents; each block lists, per term, the positions of that
term in the block, so it is built in one pass without a shuffle and can serve any number
of test sets. A search takes every window of test words, starts from the positions of its
rarest term, shifts them by the term's offset in the window, and intersects them with the
next rarer terms' positions, shifted likewise. What is left after the last term is an
occurrence. With `slop`, terms may stray that many words from their offset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.words import word_hashes, word_spans
from wardstar.sources.layers import job_dir

#: UTF-8 bytes of text in a block of the index.
BLOCK_BYTES = 8 << 20
#: UTF-8 bytes of test items that are searched for in one pass over the index.
PASS_BYTES = 8 << 20
#: Candidate positions that are intersected at once.
CANDIDATES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: 0-9, a-z and all that isn't ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_INDEX = "keys array<long>, doc_ids array<{id}>, sizes array<int>, terms binary, counts binary, positions binary"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, lower-cased, and how many words each text has."""
    texts = pc.binary_join_element_wise(pc.fill_null(texts, b""), pa.scalar(b""), pa.scalar(b" "))
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    starts, ends = word_spans(data, _IN_WORD)
    sizes = np.diff(np.searchsorted(starts, offsets - offsets[0]))
    return word_hashes(data, starts, ends), sizes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        part = np.cumsum(sizes) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            if j == i:
                continue
            rows = batch.slice(i, j - i)
            hashes, sizes = words_of(rows["text"])
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            terms, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tolist()], pa.list_(kind)) for x, kind in ((np.asarray(rows["key"]), pa.int64()),)]
                + [pa.array([rows["doc_id"].to_pylist()], pa.list_(rows["doc_id"].type)), pa.array([sizes.tolist()], pa.list_(pa.int32()))]
                + [pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.int32), order)],
                ["keys", "doc_ids", "sizes", "terms", "counts", "positions"],
            )


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of `docs` (doc_id, text; other columns are ignored), one row per block of documents.

    `keys` identify rows by doc_id and text. The index is written under the
    session's shared folder, and every word of every text is in it.
    """
    path = f"{job_dir(docs.sparkSession, 'positional-index')}/index"
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(_blocks, _INDEX.format(id=kind)).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class Windows:
    """Windows of test words: their terms and offsets, rarest first, and the item each is from."""

    def __init__(self, items: list[tuple], length: int):
        self.names = [name for name, _ in items]
        hashes, sizes = words_of(pa.array([text for _, text in items], pa.binary()))
        begins = np.append(0, np.cumsum(sizes))
        first, item = [], []
        for k, size in enumerate(sizes):
            n = max(1, size - length + 1) if size else 0
            first.append(begins[k] + np.arange(n))
            item.append(np.full(n, k))
        first, self.item = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (first, item))
        self.sizes = np.minimum(sizes[self.item], length)
        self.offsets = np.tile(np.arange(length), (len(first), 1))
        held = self.offsets < self.sizes[:, None]
        self.terms = np.where(held, hashes[np.minimum(first[:, None] + self.offsets, max(0, len(hashes) - 1))] if len(hashes) else 0, 0)
        self.vocabulary = np.unique(hashes)

    def order(self, counts: dict[int, int]) -> None:
        """Puts each window's rarest terms first; windows with a term that no document has go."""
        known = np.array([counts.get(int(x), 0) for x in self.vocabulary.view(np.int64)], np.float64)
        held = self.offsets < self.sizes[:, None]
        often = np.where(held, known[np.minimum(np.searchsorted(self.vocabulary, self.terms), max(0, len(known) - 1))] if len(known) else 0, np.inf)
        by, stay = np.argsort(often, axis=1, kind="stable"), often.min(axis=1, initial=np.inf) > 0
        self.offsets, self.terms = (np.take_along_axis(x, by, 1)[stay] for x in (self.offsets, self.terms))
        self.item, self.sizes = self.item[stay], self.sizes[stay]


def _frequencies(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, counts in zip(batch["terms"], batch["counts"], strict=True):
                terms, counts = np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int32)
                at = np.isin(terms, vocabulary)
                yield pa.RecordBatch.from_arrays([pa.array(terms[at].view(np.int64)), pa.array(counts[at].astype(np.int64))], ["term", "n"])

    return counted


def _occurrences(windows: Windows, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in a block, and the positions where they start."""
    begins = np.append(0, ends[:-1])
    listed = np.repeat(np.arange(len(terms), dtype=np.int64), ends - begins) << 32 | positions
    term = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    held = np.arange(windows.terms.shape[1]) < windows.sizes[:, None]
    there = np.flatnonzero(((terms[term] == windows.terms) | ~held).all(axis=1))
    sizes = (ends - begins)[term[there, 0]]
    found = [(there[:0], positions[:0].astype(np.int64))]
    part = np.cumsum(sizes) // CANDIDATES
    for which in np.split(np.arange(len(there)), np.flatnonzero(np.diff(part)) + 1) if len(there) else []:
        n = sizes[which]
        window = np.repeat(there[which], n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = positions[begins[term[window, 0]] + nth].astype(np.int64) - windows.offsets[window, 0]
        window, start = window[start >= 0], start[start >= 0]
        for k in range(1, windows.terms.shape[1]):
            if not len(window):
                break
            wanted = term[window, k].astype(np.int64) << 32
            low = wanted | np.maximum(0, start + windows.offsets[window, k] - slop)
            at = np.searchsorted(listed, low)
            near = np.append(listed, np.iinfo(np.int64).max)[at] <= (wanted | start + windows.offsets[window, k] + slop)
            near |= k >= windows.sizes[window]
            window, start = window[near], start[near]
        found.append((window, start))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matches(windows: Windows, slop: int, kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document with an occurrence: the items, and the runs of words inside occurrences."""
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, counts, positions = (np.frombuffer(row[k], t) for k, t in (("terms", np.uint64), ("counts", np.int32), ("positions", np.int32)))
                if not len(terms) or not len(windows.item):
                    continue
                window, start = _occurrences(windows, terms, np.cumsum(counts), positions, slop)
                bounds = np.append(0, np.cumsum(row["sizes"]))
                doc = np.searchsorted(bounds, start, "right") - 1
                stop = start + windows.sizes[window]
                whole = stop <= bounds[doc + 1]
                by = np.lexsort((start[whole], doc[whole]))
                window, start, stop, doc = (x[whole][by] for x in (window, start, stop, doc))
                keys, items, runs = [], [], []
                for at in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1) if len(doc) else []:
                    reach = np.maximum.accumulate(stop[at])
                    heads = np.flatnonzero(np.append(True, start[at][1:] > reach[:-1]))
                    tails = np.append(heads[1:], len(at)) - 1
                    first = bounds[doc[at[0]]]
                    keys.append(row["keys"][doc[at[0]]])
                    items.append([windows.names[k] for k in np.unique(windows.item[window[at]])])
                    runs.append([{"start": int(a - first), "stop": int(b - first)} for a, b in zip(start[at][heads], reach[tails], strict=True)])
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(items, pa.list_(kind)), pa.array(runs, pa.list_(span))], ["key", "items", "runs"])

    return matched


def find_passages(index: DataFrame, tests: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """(key, items, runs) per indexed document in which a window of `length` consecutive test words occurs.

    `tests` has item_id and text; an item of fewer words is one window, one
    without words none. `runs` are the word ranges inside any occurrence, in
    order and apart. Test items are searched in passes of bounded size, each over
    the whole index.
    """
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    kind = tests.schema["item_id"].dataType.simpleString()
    schema = f"key long, items array<{kind}>, runs array<struct<start: long, stop: long>>"
    found = None
    for k in range(passes):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", F.col("text").cast("binary"))
        items = part.toArrow()
        windows = Windows(list(zip(items["item_id"].to_pylist(), items["text"].to_pylist(), strict=True)), length)
        counts = index.select("terms", "counts").mapInArrow(_frequencies(windows.vocabulary), "term long, n long").groupBy("term").agg(F.sum("n"))
        windows.order({term: n for term, n in counts.collect()})
        hits = index.select("keys", "sizes", "terms", "counts", "positions").mapInArrow(_matches(windows, slop, items["item_id"].type), schema)
        found = hits if found is None else found.union(hits)
    met = "named_struct('stop', greatest(a.stop, x.stop), 'n', a.n + greatest(0L, x.stop - greatest(a.stop, x.start)))"
    runs = F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs")
    rows = found.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), runs)
    return rows.withColumn("n_hit", F.expr(f"aggregate(runs, named_struct('stop', 0L, 'n', 0L), (a, x) -> {met}, a -> a.n)"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, length: int = 10) -> DataFrame:
    """`docs` without the documents in which a window of `length` consecutive words of a test item occurs."""
    found = find_passages(build_index(docs), tests, length).select("key")
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["key"], "left_anti")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies inside 10-word windows of benchmark items, and of which items."""
    index = build_index(spark.read.parquet(f"{source_dir}/documents.parquet"))
    found = find_passages(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    rows = index.select(F.explode(F.arrays_zip("keys", "doc_ids", "sizes")).alias("d"))
    rows = rows.select(F.col("d.keys").alias("key"), F.col("d.doc_ids").alias("doc_id"), F.col("d.sizes").cast("long").alias("n_words"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return rows.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(names, ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
