"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A model normalises text before it cuts it into pieces: its compiled character map replaces
the longest known prefix at each place, and spaces become U+2581. The same steps are taken
here with a record of where each normalised byte came from, so the end of every piece leads
back to a place in the original text. The spans of a text's pieces cover it without gaps.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.parts import PartEncoder

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of text that are encoded at once.
AT_ONCE = 2_000_000


class CharacterMap:
    """A compiled character map: a double-array trie of byte sequences, and what each becomes."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.strings = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known sequence at `at`."""

        def children(unit: int) -> int:
            return unit >> 10 << (8 if unit >> 9 & 1 else 0)

        found, node = None, children(self.units[0])
        for k in range(at, len(text)):
            node ^= text[k]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[k]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = k + 1 - at, self.strings[start : self.strings.index(0, start)]
        return found


class Normaliser:
    """A model's normalisation, with the source of every byte of its result."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source offset of each of its bytes and of its end."""
        if not text:
            return b"", np.zeros(1, np.int64)
        space = SPACE.encode() if self.escape else b" "
        if not self.map.units and not self.squeeze:
            data = np.frombuffer(text, np.uint8)
            sizes = np.where(data == 0x20, len(space), 1)
            source = np.concatenate([np.zeros(len(space) * self.prefix, np.int64), np.repeat(np.arange(len(text)), sizes), [len(text)]])
            return space * self.prefix + text.replace(b" ", space), source
        out, source, at, after_space = [], [], 0, self.squeeze
        while at < len(text):
            size, new = (self.map.longest(text, at) if self.map.units else None) or (_character(text, at), None)
            new = text[at : at + size] if new is None else new
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if self.prefix and not out:
                    out.append(space)
                    source += [at] * len(space)
                new = new.replace(b" ", space)
                out.append(new)
                source += [at] * len(new)
                after_space = self.squeeze and new.endswith(space)
            at += size
        done = b"".join(out)
        while self.squeeze and done.endswith(space):
            done = done[: -len(space)]
        ends = source[len(done)] if len(done) < len(source) else len(text)
        return done, np.array([*source[: len(done)], ends])


def _character(text: bytes, at: int) -> int:
    """Bytes of the character at `at`."""
    return 1 if text[at] < 0xC0 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4


class PieceEncoder:
    """Ids and source spans of whole texts under one model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(model)
        ids = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        # A byte piece stands for one byte; the unknown piece is as long as what it stands for.
        self.sizes = np.array([1 if self.processor.is_byte(i) else len(piece.encode()) for i, piece in enumerate(pieces)])
        self.unknown = self.processor.unk_id()
        whole = not self.normalise.map.units and not self.normalise.squeeze and self.normalise.prefix
        if whole and not any(SPACE in piece.lstrip(SPACE) for piece in pieces) and self.processor.is_byte(self.processor.encode("\x01")[-1]):
            self.encode = PartEncoder(self.processor.encode, np.array([piece.startswith(SPACE) for piece in pieces]))
        else:
            self.encode = lambda texts: [np.asarray(x, "<u4").tobytes() for x in self.processor.encode(texts, num_threads=1)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(x, "<u4").astype(np.int32) for x in self.encode(texts)]

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in the UTF-8 bytes of the text; it begins where the one before ends."""
        normal, source = self.normalise(text.encode())
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            pieces = self.processor.encode(text, out_type="immutable_proto").pieces
            sizes = np.array([len(piece.piece.encode()) if piece.id == self.unknown else self.sizes[piece.id] for piece in pieces])
        return source[np.minimum(np.cumsum(sizes), len(normal))].astype(np.int32)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch of bounded size, and their texts; NULL counts as empty."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // AT_ONCE
    for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else []:
        rows = batch.slice(at[0], len(at))
        yield rows, pc.fill_null(rows["text"], "").to_pylist()


def encode(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """Adds to `docs` the columns ids and ends: a text's pieces, and where each ends in its UTF-8 bytes.

    The ids are those of the sentencepiece library without begin and end ids. NULL
    and empty texts have no pieces. Columns named ids or ends are replaced. With
    `decoded`, the column text becomes what the ids decode to, in the same pass.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    names = [name for name in docs.columns if name not in ("ids", "ends")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for rows, texts in _texts(batch):
                ids = encoder.ids(texts)
                ends = [encoder.ends(text, x) for text, x in zip(texts, ids, strict=True)]
                if decoded:
                    back = pa.array([encoder.processor.decode(x.tolist()) for x in ids], pa.string())
                    rows = rows.set_column(names.index("text"), "text", back)
                yield pa.RecordBatch.from_arrays([*rows.columns, _lists(ids), _lists(ends)], [*names, "ids", "ends"])

    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(names).mapInArrow(encoded, f"{fields}, ids array<int>, ends array<int>")


def decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Sets the column text of `docs` to what its ids (array of int; NULL counts as empty) decode to."""
    with open(model_file, "rb") as file:
        model = file.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [processor.decode(ids.as_py() or []) for ids in rows["ids"]]
                yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    docs = docs if "text" in docs.columns else docs.withColumn("text", F.lit(""))
    return docs.mapInArrow(decoded, docs.schema)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(x) for x in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], pa.int32()))


def _digests(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes and decodes each text, and keeps only counts and digests of both."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for rows, texts in _texts(batch):
                out = []
                for text, ids in zip(texts, encoder.ids(texts), strict=True):
                    ends, ids = encoder.ends(text, ids), ids.tolist()
                    listed = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
                    decoded = hashlib.sha256(encoder.processor.decode(ids).encode()).hexdigest()
                    out.append((len(ids), listed, decoded, zlib.crc32(ends.astype("<i4").tobytes())))
                columns = [list(x) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, columns)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_crc32"])

    return digested


def round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids of the text they decode to, and of where its pieces end in the text."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.col("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_digests(model), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_crc32 long")
