"""SentencePiece ids and spans against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from wardstar.llm.pieces import MODEL, Normaliser, PieceEncoder, encode

ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "\n", " \n ", "▁", "a ▁b", "a▁ b", "▁ a", "a\tb  c   d",
    "<s> </s> <unk> <0x0A>", "é é 漢字 かな 한국어 😀 \U000e0001", "x" * 500 + " y", "a  b　 c", "\x00 \x1f a\x1c b", "word " * 3000,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoder(model) -> PieceEncoder:
    return PieceEncoder(model)


def check(encoder: PieceEncoder, texts: list[str]) -> None:
    for text, ids in zip(texts, encoder.ids(texts), strict=True):
        assert ids.tolist() == encoder.processor.encode(text)
        ends = encoder.ends(text, ids)
        assert (np.diff(ends, prepend=0) >= 0).all() and (not text or ends[-1] == len(text.encode()))


def test_odd_texts(encoder):
    check(encoder, ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é▁\n\t.漢  "), max_size=12), max_size=4))
def test_any_text(encoder, texts):
    check(encoder, texts)


def test_spans_hold_their_pieces(encoder):
    text = "Größe  und Maß"
    ids = encoder.ids([text])[0]
    ends = encoder.ends(text, ids)
    spans = [text.encode()[i:j].decode() for i, j in zip([0, *ends], ends)]
    assert "".join(spans) == text
    assert [encoder.processor.id_to_piece(int(i)).replace("▁", " ") for i in ids][1:] == spans[1:]


def test_normalisation_by_character_map(model):
    """The compiled map of Unicode compatibility forms gives the library's own result and sources."""
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec()))
    normalise = Normaliser(spec.SerializeToString())
    for text in [*ODD, "ﬁ  x ①", "ｶﾞ が", "  ﬀ  ½ ", "Å"]:
        normal, source = normalise(text.encode())
        expected, offsets = library.Normalize(text, with_offsets=True)
        assert normal.decode() == expected
        letters = np.cumsum([0, *(len(c.encode()) for c in expected)])
        places = np.cumsum([0, *(len(c.encode()) for c in text)])
        if expected:
            assert source[letters].tolist() == places[offsets].tolist()


def test_odd_rows(spark):
    rows = [(1, None, 7), (None, "two words", 8), (3, "", None), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    assert found.columns == ["doc_id", "text", "ids", "ends"]
    assert sorted(len(r.ids) for r in found.collect()) == [0, 0, 0, 2]
    assert encode(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).count() == 0
