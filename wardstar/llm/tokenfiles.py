"""Token ids of a corpus in compressed binary files from which single documents can be read.

A file is a sequence of zstandard frames, each decodable by itself and with a checksum, and
ends with a seek table. Every zstandard tool can decompress it; a reader that wants a few
documents fetches the table and then only the frames that hold them.

    frames      the ids of whole documents, 32 bits each, little-endian, as four byte planes:
                first the lowest byte of every id in the frame, last the highest
    seek table  a skippable frame whose content is: a zstandard frame with the documents'
                doc_ids and id counts and the frames' document counts, sizes and checksums
                (crc32 of the compressed frame), 64 bits each; then the number of documents
                and frames and the size of that zstandard frame, 64 bits each

Files are written and read by Spark's own readers and writers, so they can lie in any store
that Spark reaches, and a lost executor leaves no half-written file. The text writer puts a
separator behind each row, here an empty skippable frame, which decompressors pass over.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstar.llm.parts import PartEncoder
from wardstar.sources.layers import job_dir

VOCABULARY = "byte_bpe_50k.json"
END = 2
#: UTF-8 bytes of text per file, on average; characters encoded at once; ids per frame, but for longer documents.
FILE_BYTES = 64 << 20
AT_ONCE = 4_000_000
FRAME_IDS = 1 << 18
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
_SKIPPABLE = 0x184D2A51
NO_ID = -(1 << 63)


def pack_frame(ids: bytes) -> bytes:
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3, write_checksum=True).compress(np.ascontiguousarray(planes).tobytes())


def unpack_frame(frame: bytes) -> bytes:
    """The ids in a frame; raises if its bytes were changed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).tobytes()


def seek_table(doc_ids: list[int], counts: list[int], frames: list[tuple[int, int, int]]) -> bytes:
    """`frames`: documents, compressed bytes and crc32 of each."""
    content = zstandard.compress(np.array([*doc_ids, *counts, *(x for frame in frames for x in frame)], "<i8").tobytes())
    content += struct.pack("<QQQ", len(doc_ids), len(frames), len(content))
    return struct.pack("<II", _SKIPPABLE, len(content)) + content


class TokenFile:
    """A token file that is open for reading at any place."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, os.SEEK_END) - len(SEPARATOR)
        file.seek(end - 24)
        docs, frames, size = struct.unpack("<QQQ", file.read(24))
        file.seek(end - 24 - size)
        table = np.frombuffer(zstandard.decompress(file.read(size)), "<i8")
        self.doc_ids, self.counts, frame = table[:docs], table[docs : 2 * docs], table[2 * docs :].reshape(frames, 3)
        self.first = np.append(0, np.cumsum(frame[:, 0]))
        self.sizes, self.checks = frame[:, 1], frame[:, 2]
        self.places = np.cumsum(self.sizes + len(SEPARATOR)) - self.sizes - len(SEPARATOR)

    def frame(self, k: int) -> list[tuple[int, bytes]]:
        """(doc_id, ids) of the documents in frame k. Raises ValueError if the frame is damaged."""
        self.file.seek(int(self.places[k]))
        data = self.file.read(int(self.sizes[k]))
        if zlib.crc32(data) != self.checks[k]:
            raise ValueError(f"frame {k} is damaged")
        ids, docs = unpack_frame(data), range(self.first[k], self.first[k + 1])
        ends = np.cumsum(self.counts[docs.start : docs.stop]) * 4
        return [(int(self.doc_ids[d]), ids[int(end) - 4 * int(self.counts[d]) : int(end)]) for d, end in zip(docs, ends, strict=True)]

    def read(self, wanted: set[int]) -> list[tuple[int, bytes]]:
        """(doc_id, ids) of the wanted documents, decompressing only the frames that hold one."""
        at = np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        frames = np.unique(np.searchsorted(self.first, at, "right") - 1)
        return [x for k in frames for x in self.frame(int(k)) if x[0] in wanted]


def _encoder(kept: dict) -> PartEncoder:
    """Kept in `kept` for the next tasks of the same Python worker, with the words it has learned."""
    if "encoder" not in kept:
        tokenizer = Tokenizer.from_str(kept["vocabulary"])
        tokens = tokenizer.get_vocab(with_added_tokens=True)
        opens = np.zeros(max(tokens.values()) + 1, bool)
        opens[[i for token, i in tokens.items() if token.startswith("Ġ")]] = True
        kept["encoder"] = PartEncoder(lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, opens)
    return kept["encoder"]


def _rows(shared: Broadcast[dict], end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per frame of the partition's documents, then its seek table. `shared` holds the vocabulary."""
    last = struct.pack("<I", end)

    def row(data: bytes) -> pa.RecordBatch:
        size = pa.py_buffer(struct.pack("<ii", 0, len(data)))
        return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), 1, [None, size, pa.py_buffer(data)])], ["value"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, doc_ids, counts, frames, held, size = _encoder(shared.value), [], [], [], [], 0
        for batch in batches:
            part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // AT_ONCE
            for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else []:
                rows = batch.slice(at[0], len(at))
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode(pc.fill_null(rows["text"], "").to_pylist()), strict=True):
                    held.append(ids + last)
                    doc_ids.append(doc_id)
                    counts.append(len(held[-1]) // 4)
                    size += counts[-1]
                    if size >= FRAME_IDS:
                        data = pack_frame(b"".join(held))
                        frames.append((len(held), len(data), zlib.crc32(data)))
                        held, size = [], 0
                        yield row(data)
        if held:
            data = pack_frame(b"".join(held))
            frames.append((len(held), len(data), zlib.crc32(data)))
            yield row(data)
        if frames:
            yield row(seek_table(doc_ids, counts, frames))

    return written


def write_token_files(docs: DataFrame, vocabulary_file: str, path: str, end: int = END) -> None:
    """Writes the ids of all texts of `docs` (integer doc_id, text) under `path`, in ascending order of doc_id.

    The order holds within a file and from file to file by number. Every document
    ends with the id `end`, also a NULL or empty text. Rows without a doc_id come
    first, under `NO_ID`, and are read back without one.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(8, math.ceil(size / FILE_BYTES))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    # Any number of rows can lack a doc_id, so they are dealt over files by their texts.
    deal = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("deal")
    rows = docs.select(doc_id, "text", deal).repartitionByRange(files, "doc_id", "deal").sortWithinPartitions("doc_id", "deal", "text")
    # A worker process keeps the value of a broadcast from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})
    frames = rows.select("doc_id", "text").mapInArrow(_rows(shared, end), "value string")
    frames.write.option("lineSep", SEPARATOR.decode()).option("compression", "none").text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            file, before = TokenFile(pa.BufferReader(content.as_buffer())), 0
            for k in range(len(file.sizes)):
                doc_ids, ids = zip(*file.frame(k), strict=True)
                sizes = np.array([len(x) // 4 for x in ids])
                starts, before = before + np.cumsum(sizes) - sizes, before + int(sizes.sum())
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(ids)), pa.array([None if x == NO_ID else x for x in doc_ids], pa.int64()), pa.array(starts), tokens], ["path", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, doc_id, start, ids) of every document in the token files under `path`; `start` counts within its file."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_documents, "path string, doc_id long, start long, ids array<int>")


def _checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _documents(batches):
        ids = batch["ids"]
        data, ends = np.ascontiguousarray(ids.values.to_numpy(), "<i4").tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        found = [zlib.crc32(data[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pc.list_value_length(ids).cast(pa.int64()), pa.array(found, pa.int64())], ["path", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_contents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns where each lies in them, from the files."""
    path = f"{job_dir(spark, 'token-files')}/ids"
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary, path)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(_checks, "path string, doc_id long, start long, n_tokens long, ids_crc32 long")
    rows.write.parquet(f"{path}-read")
    rows = spark.read.parquet(f"{path}-read")
    # One row per file.
    totals = rows.groupBy("path").agg(F.sum("n_tokens").alias("total"))
    in_order = Window.orderBy(F.length("path"), "path")  # part-99999 comes before part-100000
    earlier = F.coalesce(F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(totals.select("path", earlier.alias("earlier")), "path").select(
        "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"
    )
