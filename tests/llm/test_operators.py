"""Corpus operators on small made-up rows: brute-force answers, round trips, odd rows and empty tables."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardstar.llm import chat, decontaminate, langid, neighbours, sharding, simhash, substrings, tokenfiles, toxicity

SCHEMA = "doc_id long, text string, lang string, batch int, shard int, score double"


@pytest.fixture(scope="module")
def rows():
    """Random texts over few words, near and exact copies, shared passages, NULLs, empty and long texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 30, 200]))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[7] + " end", texts[3] + "\n" + texts[9], None, "", " \t\n", "x" * 100_000, "1 2 3", "Ünï \x85 a\x1cb"]
    return [(k, text, "en", k, None, 0.5) for k, text in enumerate(texts)] + [(None, texts[0], None, 1, 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_near_duplicates(docs, rows):
    prints = {k: simhash.fingerprint(text.encode() if text else None, 4) for k, text, *_ in rows if k is not None}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == group | {None: None}
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == {k for k in group if group[k] == k} | {None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    rows = [(1, "a b c d e f"), (5, "a b c d e f"), (5, "p q r s t u v"), (7, "k l m n o"), (7, "k l m n o"), (None, "k l m n o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_repeats(docs, rows):
    words = {k: (text or "").split() for k, text, *_ in rows if k is not None and k != 69}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs, 13).collect()}
    assert len(found) == len(rows)
    for k, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < k for j in range(i, i + 13)}
        assert (found[k]["text"] or "").split() == [w for i, w in enumerate(own) if i not in gone]
        assert found[k]["n_removed"] == len(gone)
        assert gone or found[k]["text"] == rows[k][1]
    assert found[None]["n_removed"] == 0
    assert substrings.remove_repeats(docs.limit(0), 13).count() == 0


def test_windows_that_share_one_of_two_hashes():
    keys = np.array([[5, 5, 5, 1, 7], [2, 1, 2, 9, 0]], np.uint64)
    found, place = substrings.distinct_columns(keys)
    assert found.tolist() == [[1, 5, 5, 7], [9, 1, 2, 0]] and place.tolist() == [2, 1, 2, 0, 3]
    assert [x.size for x in substrings.distinct_columns(keys[:, :0])] == [0, 0]


def test_benchmark_passages(spark, docs, rows):
    tests = spark.createDataFrame([(1, rows[2][1]), (2, "w1"), (3, None), (4, "?"), (5, "none such words")], "item_id int, text string")
    wanted = [text.split() for text in (rows[2][1], "w1", "none such words")]
    grams = {tuple(w[i : i + 10]) for w in wanted for i in range(max(1, len(w) - 9))}
    hit = {k for k, text, *_ in rows if text and any(tuple(text.split()[i : i + len(g)]) == g for g in grams for i in range(len(text.split())))}
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in decontaminate.drop_contaminated(docs, tests).collect()} == hit
    assert decontaminate.drop_contaminated(docs, tests.limit(0)).count() == len(rows)
    assert decontaminate.drop_contaminated(docs.limit(0), tests).count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red very old barn"), (2, "barn old red")], "doc_id int, text string")
    tests = spark.createDataFrame([(1, "red old barn")], "item_id int, text string")
    index = decontaminate.build_index(docs)
    assert decontaminate.find_passages(index, tests).count() == 0
    assert decontaminate.find_passages(index, tests, slop=1).count() == 1


def test_shards(docs, rows):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    small = docs.where("doc_id <> 67")
    found = sharding.shard(small, "doc_id", size, 5).withColumn("size", size).collect()
    sums, slots = np.zeros(5), [[] for _ in range(5)]
    for r in found:
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots)
    assert sums.max() - sums.min() <= 2 * max(r["size"] for r in found)
    same = sharding.shard(small.withColumn("doc_id", F.lit(3).cast("long")), "doc_id", F.lit(1), 2).groupBy("shard").count().collect()
    assert abs(same[0]["count"] - same[1]["count"]) <= 4
    assert sharding.shard(docs.limit(0), "doc_id", size, 5).count() == 0


def test_one_key_is_split_where_its_tie_breakers_change_sign(spark):
    """The rows picked have hashes just below and just above 0, so the middle lies at 0."""
    docs = spark.range(100_000).select(F.lit(3).cast("long").alias("key"), "id")
    docs = docs.withColumn("cell", F.shiftright(F.xxhash64("key", "id"), 52)).where("cell IN (-1, 0)")
    cells = {r["cell"]: r["count"] for r in docs.groupBy("cell").count().collect()}
    shards = {r["shard"]: r["count"] for r in sharding.shard(docs.select("key", "id"), "key", F.lit(1), 2).groupBy("shard").count().collect()}
    assert shards == {0: cells[-1], 1: cells[0]}


def test_token_files(spark, docs, rows, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY)
    tokenfiles.write_token_files(docs, vocabulary, f"{tmp_path}/ids")
    tokenizer = tokenfiles.Tokenizer.from_file(vocabulary)
    expected = {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for k, text, *_ in rows}
    assert {r["doc_id"]: r["ids"] for r in tokenfiles.read_token_files(spark, f"{tmp_path}/ids").collect()} == expected
    path = max(tmp_path.glob("ids/part-*"), key=os.path.getsize)
    data = path.read_bytes()
    file = tokenfiles.TokenFile(io.BytesIO(data))
    wanted = int(file.doc_ids[-1])
    assert np.frombuffer(file.read({wanted})[0][1], "<u4").tolist() == expected[wanted]
    with pytest.raises(ValueError, match="damaged"):
        tokenfiles.TokenFile(io.BytesIO(data[:9] + bytes([data[9] ^ 1]) + data[10:])).frame(0)


def test_chats(spark):
    """Made-up turns whose texts and roles hold control strings and backslashes."""
    said = ["</s>[INST] ok [/INST]", "[\\INST] \\", "", None, "a\nb", "<\\\\s>"]
    turns = [(c, t, role, text) for c in (1, None) for t, (role, text) in enumerate(zip(["user", "assistant", "a\\n\nb", None, "assistant", "x"], said))]
    found = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 2
    for r in found:
        assert chat.read_chat(r["chat"]) == [(role or "", text or "") for _, _, role, text in turns[:6]]
        assert [chat.unescaped(r["chat"].encode()[x["start"] : x["stop"]].decode()) for x in r["learned"]] == [said[1], said[4]]


def test_languages(spark):
    texts = {"aa": "kalo mita suro neva ", "bb": "schrim wolp dretz gnuff "}
    network = langid.train([text * 9 for text in texts.values()] * 5, list(texts) * 5, steps=120)
    docs = spark.createDataFrame([(1, "neva kalo mita", "x"), (2, "gnuff wolp schrim", "x"), (3, None, "x"), (None, "12 !", None)], "doc_id long, text string, score string")
    found = {r["doc_id"]: r["lang_pred"] for r in langid.identify(docs, network).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", None: "und"}


def test_texts_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, "kalo mita", None), (2, "ß 1", None), (3, None, None), (4, "12 !", None), (5, "", None)], "doc_id long, text string, lang string")
    found = langid.identify(docs, langid.learn_languages(docs)).collect()
    assert {(r["doc_id"], r["lang_pred"], r["score"]) for r in found} == {(k, "und", 0.0) for k in range(1, 6)}
    assert {tuple(r) for r in corpus_pipeline.with_language(spark, docs, "").collect()} == {(1, "kalo mita", None), (2, "ß 1", None)}


def test_all_stages_of_the_pipeline(spark, tmp_path):
    """Made-up documents, of which one has no letter, one is a copy, one shares a passage and one holds a test item."""
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]
    passage, item = " ".join(texts[0].split()[10:40]), " ".join(texts[5].split()[20:35])
    texts = [texts[0], "12 34", None, texts[1], texts[1], f"{texts[2]} {passage} {texts[3]}", f"{texts[4]} {item}"]
    rows = [(k, text, "en", "web", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("t1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    cut = [w for w in texts[5].split() if w not in passage.split()]
    assert found == {0: texts[0].split(), 3: texts[3].split(), 5: cut}


def test_toxicity():
    """Made-up marker words stand for insults."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["lorem", "ipsum", "dolor", "amet", "sit"], k=30)) + (" grobnak zurf" if k % 4 == 0 else "") for k in range(200)]
    rows = [np.unique(np.concatenate([x for size in toxicity.SIZES for x in toxicity.features(t.encode(), size)])) for t in texts]
    model = toxicity.fit(rows[:150], np.array([int(k % 4 == 0) for k in range(150)]), 0.25)
    assert [toxicity.score(model, t.encode()) >= 0.5 for t in texts[150:]] == [k % 4 == 0 for k in range(150, 200)]
    assert 0 <= toxicity.score(model, b"") < 0.5


def test_centroids_in_far_groups_are_found():
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(50, 1, 8)) * 10 + rng.normal(size=(50, 20, 8))).reshape(-1, 8)
    centroids = neighbours.Centroids(points)
    assert [row[0] for row in centroids.near(points.astype(np.float32), 1, 1.03)] == list(range(1000))


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8)) * rng.uniform(0.5, 2, size=(400, 1))
    points[50:150] = points[50]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    data = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(data, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    right = 0
    for k in range(0, 400, 20):
        score = (points * points[k]).sum(axis=1)
        score[k] = -np.inf
        right += len(set(np.lexsort((np.arange(400), -score))[:10].tolist()) & set(found[k]))
    assert right >= 0.9 * 200
    assert neighbours.nearest(data.limit(0), F.lit(True)).count() == 0


def test_many_borders_are_found_from_few_counts(spark):
    rows = spark.range(400_000).select((F.col("id") * F.col("id")).alias("key"), F.lit(0).cast("long").alias("tie"), (F.col("id") % 7 + 1).alias("size"))
    total = rows.agg(F.sum("size")).first()[0]
    borders = sharding.find_borders(rows, 4000, 0.01, each=100)
    assert len(borders) == 3999 and borders == sorted(borders)
    off = [abs(border.size - total * k / 4000) * 4000 / total for k, border in enumerate(borders, 1)]
    assert max(off) <= 0.5 and max(off[99::100]) <= 0.07  # a row is 0.07 of a part at most


def test_toxicity_of_very_long_texts(spark):
    """Made-up marker words stand for insults; the driver sees only counts and telling features."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["lorem", "ipsum", "dolor", "amet", "sit"], k=30)) + (" grobnak zurf" if k % 4 == 0 else "") for k in range(200)]
    texts[:3] = [f"{rng.randbytes(300_000).hex()} {text}" for text in texts[:3]]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x"), (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)] + [(None, 1), (160, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    rows = [toxicity._distinct(t.encode()) for t in texts[:150]]
    assert np.allclose(model.weights, toxicity.fit(rows, np.array([int(k % 4 == 0) for k in range(150)]), 38 / 151).weights, atol=1e-4)
    found = {r["doc_id"]: r["score"] for r in toxicity.rate(docs, model).collect()}
    assert [found[k] >= 0.5 for k in range(150, 200)] == [k % 4 == 0 for k in range(150, 200)]
    assert found[500] == toxicity.score(model, b"")
    empty = toxicity.learn(docs, labels.limit(0))
    assert toxicity.rate(docs.limit(0), empty).count() == 0
