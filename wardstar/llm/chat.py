"""Chat transcripts for training, with the byte ranges that the loss applies to.

A turn is `[INST] role`, a line break, its text and `[/INST]</s>`. Where a text itself holds
such a control string, a backslash goes into it, so a transcript can be read back exactly.

Transcripts are put together a batch at a time: the lengths of all pieces give the place of
each in the output, and the pieces are copied there by index, into one Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = b"[INST] ", b"\n", b"[/INST]</s>"
LEARNED = "assistant"
#: Control strings with any number of backslashes already in them.
_CONTROL = r"([\[<])(\\*)(/?(?:INST\]|s>))"
_ESCAPED = re.compile(r"([\[<])(\\*)\\(/?(?:INST\]|s>))")
#: UTF-8 bytes of text that are put together at once, but for longer conversations.
AT_ONCE = 4 << 20
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the length of each text."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8), np.diff(offsets).astype(np.int64)


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Transcripts of conversations with `turns` turns each, and the byte ranges of the assistant's texts."""
    learned = pc.fill_null(pc.equal(roles, LEARNED), False).to_numpy(zero_copy_only=False)
    names = pc.replace_substring(pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\"), "\n", "\\n")
    texts = pc.replace_substring_regex(pc.fill_null(texts, ""), _CONTROL, r"\1\2\\\3")
    pieces = [OPEN, _bytes_of(names), ROLE_END, _bytes_of(texts), CLOSE]
    sizes = np.stack([np.full(len(texts), len(x)) if isinstance(x, bytes) else x[1] for x in pieces], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    starts = ends - sizes
    out = np.empty(int(sizes.sum()), np.uint8)
    for k, piece in enumerate(pieces):
        if isinstance(piece, bytes):
            out[starts[:, k, None] + np.arange(len(piece))] = np.frombuffer(piece, np.uint8)
        else:
            data, held = piece
            out[np.repeat(starts[:, k] - np.cumsum(held) + held, held) + np.arange(len(data))] = data
    last = np.cumsum(turns)
    bounds = np.append(0, np.append(0, ends[:, -1])[last])
    chats = pa.Array.from_buffers(pa.string(), len(turns), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
    owner = np.repeat(np.arange(len(turns)), turns)[learned]
    spans = pa.StructArray.from_arrays([pa.array(x[learned, 3] - bounds[owner]) for x in (starts, ends)], fields=list(_SPANS.value_type))
    counts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(turns)))).astype(np.int32)
    return chats, pa.ListArray.from_arrays(pa.array(counts), spans, type=_SPANS)


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = np.cumsum(batch["size"].to_numpy()) // AT_ONCE
        for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else []:
            rows = batch.slice(at[0], len(at))
            turns = rows["turns"].flatten()
            chats, spans = assemble(turns.field("role"), turns.field("text"), pc.list_value_length(rows["turns"]).to_numpy().astype(np.int64))
            yield pa.RecordBatch.from_arrays([rows["conv_id"], chats, spans], ["conv_id", "chat", "learned"])


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, chat, learned) per conversation of `turns` (conv_id, turn, role, text; others are ignored).

    `learned` has the byte ranges of `chat` that hold the assistant's texts. Rows are
    ordered by turn, then role and text, NULL first; repeated rows are turns of their
    own. A NULL role or text is empty; rows with a NULL conv_id are one conversation.
    """
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text")), lambda a, b: F.when(_before(a, b), -1).when(_before(b, a), 1).otherwise(0))
    rows = turns.groupBy("conv_id").agg(said.alias("turns"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_chats, f"conv_id {kind}, chat string, learned array<struct<start: long, stop: long>>")


def _before(a, b):
    """Whether turn `a` comes before turn `b`."""
    before, same = F.lit(False), F.lit(True)
    for name in ("turn", "role", "text"):
        before |= same & F.coalesce(a[name] < b[name], a[name].isNull() & b[name].isNotNull())
        same &= a[name].eqNullSafe(b[name])
    return before


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a transcript."""
    turns = (part[len(OPEN) :].split("\n", 1) for part in chat.split(CLOSE.decode())[:-1])
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), unescaped(text)) for role, text in turns]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, chat, spans in zip(*(batch[k].to_pylist() for k in ("conv_id", "chat", "learned")), strict=True):
            turns, data = read_chat(chat), chat.encode()
            learned = "".join(unescaped(data[x["start"] : x["stop"]].decode()) for x in spans)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(chat)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        kinds = [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)], names)


def chat_contents(chats: DataFrame) -> DataFrame:
    """What each transcript of `format_chats` holds when read back: counts and digests of all turns and of the learned text."""
    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(_read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
