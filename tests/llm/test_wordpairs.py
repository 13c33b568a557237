"""The pair-index encoder against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardstar.llm import wordpairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], wordpairs.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def odd_texts() -> list[str]:
    """Made-up texts: every letter up to U+024F beside others, marks, rare spaces, special tokens, one very long word."""
    rng = random.Random(1)
    letters = [*map(chr, range(0x250)), *"́̌ΣσΑ  　中가😀�"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [a + b + "x" for a in map(chr, range(33, 0x250)) for b in ("", "'s", "1", "́")]
    return texts + ["", " \n", "a<|endoftext|>B<|startoftext|><|endoftext|>", "<|endof text|>", "it's I'LL x''s 're", "aaaa aaa aa", "x" * 50_001, "abc" * 9_000]


def test_ids_are_those_of_the_library(library):
    encoder, texts = wordpairs.WordEncoder(open(FILE, encoding="utf-8").read()), odd_texts()
    wanted = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time words are known
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == wanted


def test_documents(spark, library):
    rows = [(k, text, "own") for k, text in enumerate(odd_texts()[-8:])] + [(None, "It's", None), (9, None, None), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]
    found = wordpairs.encode(docs, FILE).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in found) == sorted((str(k), x) for (k, *_), x in zip(rows, ids))
    decoded = sorted((str(k), library.decode(x, skip_special_tokens=False)) for (k, *_), x in zip(rows, ids))
    for back in (wordpairs.encode(docs, FILE, decoded=True), wordpairs.decode(wordpairs.encode(docs, FILE), FILE)):
        assert sorted((str(r["doc_id"]), r["text"]) for r in back.collect()) == decoded
    assert wordpairs.encode(docs.limit(0), FILE).count() == 0


def test_ids_without_a_token_are_left_out(spark, library):
    lists = [[320, 49_500, -1, 1125], None, [], [70_000], [None, 320]]
    found = wordpairs.decode(spark.createDataFrame([(k, x) for k, x in enumerate(lists)], "k int, ids array<int>"), FILE).collect()
    assert {r["k"]: r["text"] for r in found} == {0: library.decode([320, 1125]), 1: "", 2: "", 3: "", 4: library.decode([320])}


def test_merges_in_another_order_are_refused():
    letters = wordpairs.byte_letters()
    vocabulary = {token: i for i, token in enumerate([*letters, *(x + "_" for x in letters), "ab", "abc"])}
    wordpairs.PairIndex(vocabulary, [["a", "b"], ["ab", "c"]], "_")
    with pytest.raises(ValueError, match="listed after"):
        wordpairs.PairIndex(vocabulary, [["ab", "c"], ["a", "b"]], "_")
