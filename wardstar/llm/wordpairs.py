"""BPE ids of texts, for vocabularies that drop white space and mark where a word ends.

All new words of a batch of texts are encoded together. An index leads from each pair of
neighbouring tokens that can be merged to all its places. Pairs are merged in the order of
their rank, each at all its places at once, after which only the pairs around these places
are looked up and added to the index. So the work grows with the number of merges, also for
a single word of any length.

White space parts words and is then lost, so words are encoded one by one and kept for later texts.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
#: UTF-8 bytes of text that are encoded at once, and words that are kept, none of them longer than LONGEST.
AT_ONCE = 2_000_000
KEPT = 300_000
LONGEST = 64
#: Letters and signs that normalisation changes in nothing but case, whatever stands beside them.
_PLAIN = re.compile("[!-~¡-ɏ]+").fullmatch


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: visible ones stand for themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class PairIndex:
    """Merges tokens of many words at once, in the order of a vocabulary's ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], end: str):
        self.size = max(vocabulary.values()) + 2  # the last id is no token's
        self.firsts, self.lasts = (np.array([vocabulary[letter + mark] for letter in byte_letters()]) for mark in ("", end))
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {a * self.size + b: rank for rank, (a, b, _) in enumerate(self.merges)}
        made = {token: rank for rank, (_, _, token) in enumerate(self.merges)}
        late = any(made.get(token, -1) >= rank for rank, pair in enumerate(self.merges) for token in pair[:2])
        if late or len(made) < len(merges) or any(self.ends[a] for a, _, _ in self.merges):
            # Then merging a pair everywhere before the next isn't the same as merging word by word.
            raise ValueError("merges must be listed after those that make their parts, and end with a word")
        self.pairs = np.array(sorted(self.ranks))
        self.pair_ranks = np.array([self.ranks[pair] for pair in self.pairs.tolist()])

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word; no word may be empty."""
        sizes = np.array([len(word) for word in words], np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        tokens, last = self.firsts[letters], np.cumsum(sizes) - 1
        tokens[last] = self.lasts[letters[last]]
        tokens = self._merged(tokens)
        return np.split(tokens.astype("<u4"), np.flatnonzero(self.ends[tokens])[:-1] + 1) if words else []

    def _merged(self, start: np.ndarray) -> np.ndarray:
        # A token that ends a word is never the left one of a pair, so no pair reaches over two words.
        pairs = start[:-1] * self.size + start[1:]
        known = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        at = np.flatnonzero(self.pairs[known] == pairs)
        ranks = self.pair_ranks[known[at]]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        heads = np.flatnonzero(np.diff(ranks, prepend=-1))
        places = {rank: list(part) for rank, part in zip(ranks[heads].tolist(), map(np.ndarray.tolist, np.split(at, heads[1:])), strict=True)} if len(at) else {}
        active = sorted(places)

        # One more place at the end, where nothing can be merged, stands for both borders.
        tokens, size, find = [*start.tolist(), self.size - 1], self.size, self.ranks.get
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        def add(rank: int, place: int) -> None:
            if rank in places:
                places[rank].append(place)
            else:
                places[rank] = [place]
                heapq.heappush(active, rank)

        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            spots = places.pop(rank)
            if left == right:
                spots.sort()  # of three equal tokens the first two are merged
            for place in spots:
                gone = after[place]
                if tokens[place] != left or tokens[gone] != right:
                    continue  # a part has been merged with its other neighbour
                tokens[place], tokens[gone] = merged, -1
                behind = after[place] = after[gone]
                before[behind] = place
                found = find(merged * size + tokens[behind])
                if found is not None:
                    add(found, place)
                ahead = before[place]
                found = find(tokens[ahead] * size + merged)
                if found is not None:
                    add(found, ahead)
        done = np.array(tokens[:-1], np.int64)
        return done[done >= 0]


class WordEncoder:
    """Ids of whole texts under a vocabulary file of the tokenizers library, as that library gives them."""

    def __init__(self, vocabulary: str):
        parts = json.loads(vocabulary)
        model, pattern = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.index = PairIndex(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.normalise = Tokenizer.from_str(vocabulary).normalizer.normalize_str
        self.cut = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.cut_plain = regex.compile(pattern).findall
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.find_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _cut(self, word: str) -> list[str | int]:
        """The word's normalised parts, and ids of special tokens in it."""
        found, at = [], 0
        for special in [*self.find_special.finditer(word), None]:
            part = word[at : special.start() if special else None]
            if _PLAIN(part):
                found += self.cut_plain(part.lower())
            elif part:
                found += [piece for piece, _ in self.cut(self.normalise(part))]
            if special:
                found.append(self.special[special.group()])
                at = special.end()
        return found

    def _learn(self, words: list[str]) -> None:
        plain, special = self.cut_plain, self.find_special.search
        cut = [plain(word.lower()) if _PLAIN(word) and not special(word) else self._cut(word) for word in words]
        new = list({part for parts in cut for part in parts if isinstance(part, str)}.difference(self.parts))
        self.parts.update(zip(new, map(np.ndarray.tobytes, self.index.encode([part.encode() for part in new])), strict=True))
        ids = self.parts
        self.words.update((word, b"".join([ids[x] if isinstance(x, str) else x.to_bytes(4, "little") for x in parts])) for word, parts in zip(words, cut, strict=True))
        for part in [part for part in new if len(part) > LONGEST]:
            del self.parts[part]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, 32 bits each, little-endian."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        used = set().union(*cut)
        if len(self.words) > KEPT:
            # Frequent words are among those of any texts, so they stay.
            self.words = {word: self.words[word] for word in used.intersection(self.words)}
        if len(self.parts) > KEPT:
            self.parts = {}
        new = list(used.difference(self.words))
        self._learn(new)
        found = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for word in [word for word in new if len(word) > LONGEST]:
            del self.words[word]
        return found


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _joined(ids: pa.ListArray, texts: pa.Array) -> pa.Array:
    """The tokens of each list, with a space between any two; those that don't exist are left out."""
    tokens = ids.flatten()
    known = pc.and_(pc.greater_equal(tokens, 0), pc.less(tokens, len(texts)))
    found = texts.take(pc.if_else(known, tokens, None))
    if found.null_count:
        row = np.repeat(np.arange(len(ids)), pc.fill_null(ids.value_lengths(), 0).to_numpy())[pc.is_valid(found).to_numpy(zero_copy_only=False)]
        offsets, found = pa.array(np.searchsorted(row, np.arange(len(ids) + 1)).astype(np.int32)), found.drop_null()
    else:
        offsets = pa.array(np.append(0, np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, found), " ")


def _tokens(vocabulary: str) -> pa.Array:
    """The token of every id."""
    parts = json.loads(vocabulary)
    tokens = {i: token for token, i in parts["model"]["vocab"].items()} | {token["id"]: token["content"] for token in parts["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // AT_ONCE
    for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else []:
        yield batch.slice(at[0], len(at))


def encode(docs: DataFrame, vocabulary_file: str, decoded: bool = False) -> DataFrame:
    """Adds to `docs` the column ids, those that the tokenizers library gives without special tokens around a text.

    NULL and empty texts have none. A column named ids is replaced. With `decoded`, the
    column text becomes what the ids decode to, in the same pass.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    names = [name for name in docs.columns if name != "ids"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = WordEncoder(vocabulary), _tokens(vocabulary)
        for batch in batches:
            for rows in _slices(batch):
                ids = _lists(encoder(pc.fill_null(rows["text"], "").to_pylist()))
                if decoded:
                    rows = rows.set_column(names.index("text"), "text", _joined(ids, tokens))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*names, "ids"])

    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(names).mapInArrow(encoded, f"{fields}, ids array<int>")


def decode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Sets the column text of `docs` to what its ids (array of int; NULL counts as empty) decode to.

    White space and upper case are lost in encoding: tokens are written with a space between
    any two, as the library does. Ids that no token has are left out.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                yield rows.set_column(rows.schema.get_field_index("text"), "text", _joined(rows["ids"], tokens))

    docs = docs if "text" in docs.columns else docs.withColumn("text", F.lit(""))
    return docs.mapInArrow(decoded, docs.schema)


def word_pair_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    rows = encode(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), decoded=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
