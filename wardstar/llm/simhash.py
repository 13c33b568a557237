"""Near-duplicate groups of documents by the bit distance between 64-bit fingerprints.

Two fingerprints at most `max_bits` apart have a common variant within half that
distance of both. So every distinct fingerprint stands for all its variants within
half the distance (2,081 of them for 4 bits), variants are gathered by value, and
those who meet at one are linked. No pair is compared that does not meet.

Variants are not shipped one by one. A variant's bucket is the parity of its bits in
each of k groups of bits; a fingerprint is sent once to each bucket that any of its
variants fall into, and only that bucket's variants are made there. Near copies differ
in bits of any group, so they spread over buckets, and k grows with the number of
distinct fingerprints, which bounds a bucket.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.components import connected_components, join_hubs_apart
from wardstar.sources.layers import job_dir

SEED = 42
#: Words whose hashes are held at once.
BLOCK = 1 << 16
#: Variants made in one bucket, on average.
BUCKET_VARIANTS = 1 << 21
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of the shingle hashes have it.

    A-Z count as a-z; words are split at ASCII white space. A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(2048, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        shingles = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)), np.uint64)
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        ones += np.bincount(places.ravel(), minlength=2048)
    counts = np.einsum("bv,vi->bi", ones.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])


def flips(groups: int, radius: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """All masks of up to `radius` bits by the bucket bits that they flip: (masks, bits in each)."""
    found = defaultdict(list)
    for size in range(radius + 1):
        for bits in itertools.combinations(range(64), size):
            shift = 0
            for bit in bits:
                shift ^= 1 << bit % groups
            found[shift].append((sum(1 << bit for bit in bits), size))
    return {k: (np.array([m for m, _ in v], np.uint64), np.array([s for _, s in v], np.uint8)) for k, v in found.items()}


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node of each node's component, for links a-b between nodes 0 to n - 1."""
    root = np.arange(n)
    while True:
        least, after = np.minimum(root[a], root[b]), root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(after, ends, least)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def _bucket_links(rows: pd.DataFrame, groups: int, max_bits: int) -> pd.DataFrame:
    """Links between the fingerprints that share a variant in this bucket, as few as keep them connected."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    masks = flips(groups, (max_bits + 1) // 2)
    variants, owners, sizes = [], [], []
    for shift, where in rows.groupby("shift").indices.items():
        mask, size = masks[shift]
        variants.append((prints[where][:, None] ^ mask).ravel())
        owners.append(np.repeat(where.astype(np.int32), len(mask)))
        sizes.append(np.tile(size, len(where)))
    variants, owners, sizes = map(np.concatenate, (variants, owners, sizes))
    order = np.argsort(variants)
    same = np.diff(variants[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((sizes[order], variants[order]))]
    first = np.append(True, np.diff(variants[order]) != 0)[: len(order)]
    centre = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    a, b, near = owners[order][centre], owners[order], sizes[order][centre] <= max_bits // 2
    near &= (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
    root = _roots(a[near], b[near], len(prints))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `max_bits` apart, directly or through others."""
    groups = max(6, math.ceil(math.log2(max(1, prints.count()) * variants_of(max_bits) / BUCKET_VARIANTS)))
    home = F.lit(0)
    for g in range(groups):
        members = sum(1 << bit for bit in range(g, 64, groups))
        members = F.lit(members - (1 << 64) if members >> 63 else members).cast("long")
        home = home.bitwiseOR(F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseAND(members)).bitwiseAND(F.lit(1)), g))
    shifts = F.array(*map(F.lit, sorted(flips(groups, (max_bits + 1) // 2))))
    sent = prints.select("fingerprint", home.alias("home"), F.explode(shifts).alias("shift"))
    sent = sent.select("fingerprint", "shift", F.col("home").bitwiseXOR(F.col("shift")).alias("bucket"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return _bucket_links(rows, groups, max_bits)

    return sent.groupBy("bucket").applyInPandas(links, "a long, b long")


def variants_of(max_bits: int) -> int:
    """How many variants a fingerprint has within half of `max_bits`."""
    return sum(math.comb(64, size) for size in range((max_bits + 1) // 2 + 1))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint long, component_id) per row of `docs` (doc_id, text; other columns are ignored).

    `component_id` is the smallest doc_id reachable over links of at most
    `max_bits` differing bits. NULL and blank texts have fingerprint 0, linked like
    any other. Rows without a doc_id are returned with a NULL component and link
    nothing. An empty table gives an empty result.
    """
    folder = job_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    texts.mapInArrow(partial(_fingerprints, shingle=shingle), schema).write.parquet(f"{folder}/prints")
    rows = docs.sparkSession.read.parquet(f"{folder}/prints")
    firsts = rows.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts.write.parquet(f"{folder}/distinct")
    firsts = docs.sparkSession.read.parquet(f"{folder}/distinct")
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits), f"{folder}/links")
    firsts = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    firsts.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")).write.parquet(f"{folder}/grouped")
    firsts = docs.sparkSession.read.parquet(f"{folder}/grouped")
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    found = join_hubs_apart(firsts, least, "component", firsts.count()).select("fingerprint", "component_id")
    return rows.join(found, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of `docs` for each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart even where they share a doc_id: of rows with different texts only
    the near duplicates go, and of a row that is repeated whole one stays. Rows without a
    doc_id all stay.
    """
    folder = job_dir(docs.sparkSession, "one-per-group")
    # Written once, so that a row has the same number each time it is read.
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    place = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "__row"))
    found = near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle, max_bits)
    repeats = found.where("component_id < doc_id").select("doc_id.__row")
    return rows.join(repeats, "__row", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
