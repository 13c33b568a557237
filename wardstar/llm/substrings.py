"""Removal of passages that an earlier document already has.

A window of `min_words` consecutive words is a repeat if the same words also start in a
document with a smaller doc_id; every word of a repeat goes. Windows are searched by
doubling: at each length only windows that are shared at about half that length are
looked at, from a few words up to `min_words`, until none is left.

Documents are hashed into batches of bounded size, whose texts are shuffled once. Per
length, each batch sends every distinct window hash once, and gets back those that other
batches have too, so a passage that a third of the documents share costs one entry per
batch. At the shorter lengths a window of `min_words` sends only the smallest hash inside
it: equal windows have equal smallest hashes, and neighbours mostly share theirs.
At the last length two hashes of 64 bits each tell whether windows are equal.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.words import again, window_hashes, word_hashes, word_spans

#: UTF-8 bytes of text in a batch, on average.
BATCH_BYTES = 8 << 20
#: UTF-8 bytes of text whose hashes meet in one bucket, on average.
BUCKET_BYTES = 16 << 20
#: The search starts at windows of about this many words.
FIRST_WORDS = 8
NO_DOCUMENT = np.iinfo(np.int64).max
_SENT = "bucket int, batch int, columns binary"
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def lengths(min_words: int) -> list[int]:
    """Window lengths to search, each at most twice the one before, the last being `min_words`."""
    found = [min_words]
    while found[0] > FIRST_WORDS:
        found.insert(0, (found[0] + 1) // 2)
    return found


class Words:
    """The words of a batch of documents, and its windows of `min_words` words within one document."""

    def __init__(self, table: pa.Table, min_words: int):
        texts = pc.fill_null(table["text"].cast(pa.binary()), b"")
        texts = pc.binary_join_element_wise(texts, pa.scalar(b""), pa.scalar(b" ")).combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) and texts.num_chunks else texts
        self.offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
        self.data = np.frombuffer(texts.buffers()[2], np.uint8)[: self.offsets[-1]]
        self.starts, self.ends = word_spans(self.data, _IN_WORD)
        self.doc = np.searchsorted(self.offsets, self.starts, "right") - 1
        ids = table["doc_id"].cast(pa.int64())
        self.ids = pc.fill_null(ids, NO_DOCUMENT).to_numpy()
        self.hashes = word_hashes(self.data, self.starts, self.ends)
        self.min_words = min_words
        last = len(self.starts) - min_words + 1
        self.windows = np.flatnonzero(self.doc[: max(0, last)] == self.doc[min_words - 1 :]) if last > 0 else np.arange(0)

    def smallest(self, length: int) -> np.ndarray:
        """For each window, the smallest hash of the runs of `length` words inside it."""
        runs = window_hashes(self.hashes, length)
        if not len(self.windows):
            return runs[:0]
        have, least, want = 1, runs, self.min_words - length + 1
        while have < want:
            step = min(have, want - have)
            least = np.minimum(least[: len(least) - step], least[step:])
            have += step
        return least[self.windows]

    def keys(self, length: int) -> np.ndarray:
        """What each window is known by at a length, as a column: at the last one, two hashes of all its words."""
        if length < self.min_words:
            return self.smallest(length)[None]
        return np.stack([window_hashes(hashes, length)[self.windows] for hashes in (self.hashes, again(self.hashes))])


def distinct_columns(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of `keys` in ascending order, and the place of each column among them."""
    order = np.argsort(keys[0])
    apart = keys[:, order[1:]] != keys[:, order[:-1]]
    if (apart.any(axis=0) & ~apart[0]).any():  # only then does the order of the other rows count
        order = np.lexsort(keys[::-1])
        apart = keys[:, order[1:]] != keys[:, order[:-1]]
    new = np.append(np.ones(min(1, len(order)), bool), apart.any(axis=0))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return keys[:, order[new]], place


def _least(place: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest of the ids at each place."""
    least = np.full(place.max(initial=-1) + 1, NO_DOCUMENT)
    np.minimum.at(least, place, ids)
    return least


def _local_firsts(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of the windows, the smallest doc_id of each, if it has several documents; each window's place."""
    keys, place = distinct_columns(words.keys(length))
    ids = words.ids[words.doc[words.windows]]
    first = _least(place, ids)
    return keys, first, first != -1 - _least(place, -1 - ids), place


def _table(buckets: list[int], batches: list[int], columns: list[np.ndarray]) -> pa.Table:
    """Rows to send. Bytes of one significance lie side by side, as ascending and small numbers then compress well."""
    packed = [np.ascontiguousarray(x).view(np.uint8).reshape(*x.shape, 8).transpose(0, 2, 1).tobytes() for x in columns]
    return pa.table({"bucket": pa.array(buckets, pa.int32()), "batch": pa.array(batches, pa.int32()), "columns": pa.array(packed, pa.binary())})


def _received(table: pa.Table, height: int) -> np.ndarray:
    """The columns, of `height` numbers each, of all rows of a table."""
    parts = [np.frombuffer(x, np.uint8).reshape(height, 8, -1).transpose(0, 2, 1) for x in table["columns"].to_pylist()]
    parts = [np.ascontiguousarray(x).view(np.uint64)[:, :, 0] for x in parts]
    return np.concatenate([np.zeros((height, 0), np.uint64), *parts], axis=1)


def _send(batch: int, columns: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket of the columns, which are in ascending order."""
    bucket = (columns[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1.0)), len(bucket))
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return _table([int(bucket[i]) for i, _ in parts], [batch] * len(parts), [columns[:, i:j] for i, j in parts])


def _meet(height: int) -> Callable[[pa.Table], pa.Table]:
    """Sends each batch the keys that others have too; the last of 3 numbers is then the smallest doc_id that holds each."""

    def met(table: pa.Table) -> pa.Table:
        columns = _received(table, height)
        ends = np.cumsum(pc.binary_length(table["columns"]).to_numpy() // (8 * height))
        _, place = distinct_columns(columns[: max(1, height - 1)])
        if height == 3:
            columns[2] = _least(place, columns[2].view(np.int64))[place].view(np.uint64)
        shared = np.flatnonzero(np.bincount(place)[place] > 1)
        columns, cuts = columns[:, shared], np.searchsorted(shared, np.append(0, ends))
        spans = [(batch, i, j) for batch, i, j in zip(table["batch"].to_pylist(), cuts[:-1], cuts[1:], strict=True) if j > i]
        return _table([0] * len(spans), [batch for batch, _, _ in spans], [columns[:, i:j] for _, i, j in spans])

    return met


def _search(length: int, before: int, min_words: int, buckets: int) -> Callable[..., pa.Table]:
    """Sends the hashes at one length of a batch's windows that were shared at the length before."""

    def sent(docs: pa.Table, shared: np.ndarray | None) -> pa.Table:
        batch = docs["__batch"][0].as_py()
        words = Words(docs, min_words)
        if shared is not None:
            keys, _, several, place = _local_firsts(words, before)
            words.windows = words.windows[(several | np.isin(keys[0], shared))[place]]
        keys, firsts, _, _ = _local_firsts(words, length)
        return _send(batch, np.vstack([keys, firsts.view(np.uint64)]) if length == min_words else keys, buckets)

    def first(docs: pa.Table) -> pa.Table:
        return sent(docs, None)

    def later(docs: pa.Table, shared: pa.Table) -> pa.Table:
        return sent(docs, _received(shared, 1)[0]) if len(docs) else _send(0, np.zeros((1, 0), np.uint64), buckets)

    return later if before else first


def _removal(min_words: int, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Cuts the repeated words out of a batch's texts."""

    def cut(docs: pa.Table, shared: pa.Table) -> pa.Table:
        words = Words(docs, min_words)
        keys, firsts, _, place = _local_firsts(words, min_words)
        first, second, earliest = _received(shared, 3)
        # A batch gets back only keys that it has sent, so each is found among its own.
        at = np.searchsorted(keys[0], first)
        while (other := keys[1, at] != second).any():
            at[other] += 1
        firsts[at] = np.minimum(firsts[at], earliest.view(np.int64))
        ids = words.ids[words.doc[words.windows]]
        repeats = words.windows[(firsts[place] < ids) & (ids != NO_DOCUMENT)]
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, repeats, 1)
        np.add.at(change, repeats + min_words, -1)
        gone = np.cumsum(change[:-1]) > 0
        # A word goes with the white space behind it, up to the next word or the end of the text.
        ends = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[words.doc + 1] - 1)
        edges = np.zeros(len(words.data) + 1, np.int8)
        edges[words.starts[gone]] += 1
        np.subtract.at(edges, ends[gone], 1)
        kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
        kept[words.offsets[1:] - 1] = False
        sizes = np.append(0, np.cumsum(kept))[words.offsets].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(sizes), pa.py_buffer(words.data[kept])])
        texts = pc.if_else(pc.is_valid(docs["text"]).combine_chunks(), texts, pa.scalar(None, pa.binary()))
        docs = docs.set_column(docs.column_names.index("text"), "text", texts.cast(pa.string()))
        counts = np.bincount(words.doc, minlength=len(docs)), np.bincount(words.doc[gone], minlength=len(docs))
        return docs.select(names).append_column("n_words", pa.array(counts[0])).append_column("n_removed", pa.array(counts[1]))

    return cut


def remove_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """`docs` (doc_id integer, text, any others) without passages that an earlier document has.

    Adds n_words and n_removed, which replace columns of these names. Words are
    split at ASCII white space and compared as they are. Texts without a repeat
    stay as they are, as do NULL texts (no words) and rows without a doc_id, which
    are also never an earlier document. Repeats inside one document stay. Windows
    are judged on the input, not on what is left of it.
    """
    names = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, buckets = (max(8, math.ceil(size / some)) for some in (BATCH_BYTES, BUCKET_BYTES))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int").alias("__batch")
    docs = docs.select(*names, batch)
    shared, before = None, 0
    for length in lengths(min_words):
        search = _search(length, before, min_words, buckets)
        if shared is None:
            sent = docs.groupBy("__batch").applyInArrow(search, _SENT)
        else:
            sent = docs.groupBy("__batch").cogroup(shared.groupBy("batch")).applyInArrow(search, _SENT)
        shared, before = sent.groupBy("bucket").applyInArrow(_meet(3 if length == min_words else 1), _SENT), length
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "__batch")
    removal = _removal(min_words, names)
    return docs.groupBy("__batch").cogroup(shared.groupBy("batch")).applyInArrow(removal, f"{fields}, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document when passages of 13 or more words that an earlier one has are removed."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return remove_repeats(docs, 13).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
