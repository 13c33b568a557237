"""Language of each document by a bidirectional gated recurrent network over its bytes.

Texts are cut into segments, which run through the network side by side; the whole text is
read. At every byte the two directions' states give a probability for each language, and a
document's probabilities are their mean over all its bytes. The network is trained by
backpropagation through time, in numpy, on a bounded sample of labelled documents.

Gates use x / (1 + |x|), which has the shape of the usual curves and costs a fraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in a segment, segments that run side by side, bytes of text held at once.
SEGMENT = 64
SIDE_BY_SIDE = 2048
AT_ONCE = 4 << 20
UNITS = 8
UNKNOWN = "und"


@dataclass
class Network:
    """Weights by name, and the languages in the order of the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        shapes = {"out": (2 * UNITS, len(languages)), "bias": (1, len(languages))}
        for way in ("ahead", "back"):
            shapes |= {f"{way}_bytes": (256, 3 * UNITS), f"{way}_gates": (UNITS, 2 * UNITS), f"{way}_state": (UNITS, UNITS)}
        return cls(languages, {k: rng.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()})


def _bent(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """x / (1 + |x|), and 1 / (1 + |x|)."""
    part = np.abs(x)
    part += 1
    np.reciprocal(part, out=part)
    return x * part, part


def _run(weights: dict[str, np.ndarray], way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each of the bytes in `data` (place, segment), read in order or backwards."""
    enter, gates, state = (weights[f"{way}_{x}"] for x in ("bytes", "gates", "state"))
    h = np.zeros((data.shape[1], UNITS), np.float32)
    states = np.empty((*data.shape, UNITS), np.float32)
    for t in range(len(data)) if way == "ahead" else reversed(range(len(data))):
        x = enter.take(data[t], axis=0)
        g, g_part = _bent(x[:, : 2 * UNITS] + h @ gates)
        g *= 0.5
        g += 0.5
        update, reset = g[:, :UNITS], g[:, UNITS:]
        held = reset * h
        new, new_part = _bent(x[:, 2 * UNITS :] + held @ state)
        if keep is not None:
            keep.append((t, h, update, reset, held, new, g_part, new_part))
        h = h + update * (new - h)
        states[t] = h
    return states


def _probabilities(network: Network, data: np.ndarray) -> np.ndarray:
    """(place, segment, language)"""
    w = network.weights
    odds = _run(w, "ahead", data) @ w["out"][:UNITS] + _run(w, "back", data) @ w["out"][UNITS:] + w["bias"]
    odds = np.exp(odds - odds.max(axis=2, keepdims=True))
    return odds / odds.sum(axis=2, keepdims=True)


def _gradients(network: Network, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean log loss over all bytes but padding."""
    w, kept = network.weights, {"ahead": [], "back": []}
    states = np.concatenate([_run(w, way, data, kept[way]) for way in kept], axis=2)
    odds = states @ w["out"] + w["bias"]
    odds = np.exp(odds - odds.max(axis=2, keepdims=True))
    error = odds / odds.sum(axis=2, keepdims=True)
    error[:, np.arange(data.shape[1]), labels] -= 1
    error *= (data != 0)[:, :, None] / max(1, np.count_nonzero(data))
    flat = error.reshape(-1, error.shape[2])
    grads = {"out": states.reshape(-1, 2 * UNITS).T @ flat, "bias": flat.sum(axis=0, keepdims=True)}
    back = error @ w["out"].T
    order = np.argsort(data.ravel(), kind="stable")
    heads = np.flatnonzero(np.diff(data.ravel()[order], prepend=-1))
    for way, at in (("ahead", 0), ("back", UNITS)):
        gates, state = w[f"{way}_gates"], w[f"{way}_state"]
        d_gates, d_state, entered = np.zeros_like(gates), np.zeros_like(state), np.empty((*data.shape, 3 * UNITS), np.float32)
        dh = np.zeros((data.shape[1], UNITS), np.float32)
        for t, h, update, reset, held, new, g_part, new_part in reversed(kept[way]):
            dh = dh + back[t, :, at : at + UNITS]
            d_new = dh * update * new_part**2
            d_held = d_new @ state.T
            d_g = np.concatenate([dh * (new - h), d_held * h], axis=1) * 0.5 * g_part**2
            d_state += held.T @ d_new
            d_gates += h.T @ d_g
            entered[t, :, : 2 * UNITS], entered[t, :, 2 * UNITS :] = d_g, d_new
            dh = dh * (1 - update) + d_held * reset + d_g @ gates.T
        d_bytes = np.zeros_like(w[f"{way}_bytes"])
        d_bytes[data.ravel()[order][heads]] = np.add.reduceat(entered.reshape(-1, 3 * UNITS)[order], heads)
        grads |= {f"{way}_gates": d_gates, f"{way}_state": d_state, f"{way}_bytes": d_bytes}
    return grads


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as rows of `SEGMENT`, padded with zeros, and each row's text."""
    sizes = np.array([len(text) for text in texts], np.int64)
    rows = -(-sizes // SEGMENT)
    data = np.zeros(int(rows.sum()) * SEGMENT, np.uint8)
    shift = (np.cumsum(rows) - rows) * SEGMENT - (np.cumsum(sizes) - sizes)
    data[np.arange(sizes.sum()) + np.repeat(shift, sizes)] = np.frombuffer(b"".join(texts), np.uint8)
    return data.reshape(-1, SEGMENT), np.repeat(np.arange(len(texts)), rows)


def train(texts: list[str], languages: list[str], steps: int = 400, batch: int = 256, seed: int = 1) -> Network:
    """A network fitted to labelled texts, with as many segments from each language in a step."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    network = Network.fresh(names, rng)
    data, owner = segments([text.lower().encode() for text in texts])
    label = np.searchsorted(names, languages)[owner] if len(owner) else owner
    places = [np.flatnonzero(label == k) for k in range(len(names))]
    places = [x for x in places if len(x)]
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, steps + 1) if places else []:
        rows = np.concatenate([rng.choice(x, -(-batch // len(places))) for x in places])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, grad in _gradients(network, np.ascontiguousarray(data[rows].T), label[rows]).items():
            mean[k] += 0.1 * (grad - mean[k])
            spread[k] += 0.01 * (grad**2 - spread[k])
            network.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return network


def predict(network: Network, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; `und` and 0 for a text without a letter, or without known languages."""
    if not network.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = np.array([bool(text) and any(map(str.isalpha, text)) for text in texts], bool)
    data, owner = segments([text.lower().encode() if ok else b"" for text, ok in zip(texts, known, strict=True)])
    total = np.zeros((len(texts), len(network.languages)))
    for k in range(0, len(data), SIDE_BY_SIDE):
        part = np.ascontiguousarray(data[k : k + SIDE_BY_SIDE].T)
        pooled = np.einsum("tsl,ts->sl", _probabilities(network, part), (part != 0).astype(np.float32))
        np.add.at(total, owner[k : k + SIDE_BY_SIDE], pooled)
    total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    best = [network.languages[k] if ok else UNKNOWN for k, ok in zip(total.argmax(axis=1), known, strict=True)]
    return best, np.where(known, total.max(axis=1), 0.0)


def learn_languages(docs: DataFrame, per_language: int = 300) -> Network:
    """Trains on `docs` (doc_id, text, lang): about `per_language` whole documents of each language.

    Rows are picked by the hash of their doc_id. Rows without a text or language are ignored.
    """
    docs = docs.where("lang IS NOT NULL AND text <> ''")
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return Network.fresh([], np.random.default_rng(0))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = docs.where(chance < share).select("doc_id", "lang", "text")
    rows = sorted(sample.collect(), key=lambda row: (str(row["doc_id"]), row["text"], row["lang"]))
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """Adds to `docs` the columns lang_pred and score, replacing any of these names.

    NULL texts and texts without a letter are `und` with score 0, and so are all texts for
    a network without languages.
    """
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // AT_ONCE
            for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else []:
                rows = batch.slice(at[0], len(at))
                best, score = predict(network, rows["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(best, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(names).mapInArrow(identified, f"{fields}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The documents that are kept from training, to measure on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a network trained on two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    network = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
