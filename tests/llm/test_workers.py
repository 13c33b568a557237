"""Operators run on executors that have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4") \\
    .config("spark.checkpoint.dir", os.getcwd()).getOrCreate()

def has_package(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("wardstar") is not None))

assert spark.range(1).mapInPandas(has_package, "id long").first()[0] == 0
sys.path.insert(0, sys.argv[1])  # from here on the driver has it
from wardstar.llm import chat, decontaminate, langid, negatives, neighbours, pieces, sharding, simhash, substrings, tokenfiles, toxicity, whitening, wordpairs
source = sys.argv[2]
for query in (decontaminate.benchmark_passages, langid.document_languages, neighbours.nearest_embeddings, pieces.round_trip, sharding.sharded_documents,
              simhash.document_groups, substrings.documents_without_repeats, tokenfiles.token_file_contents, toxicity.document_toxicity,
              whitening.whitened_embeddings, wordpairs.word_pair_round_trip):
    assert query(spark, source).count(), query
assert chat.chat_contents(chat.format_chats(spark.read.parquet(f"{source}/conversations.parquet"))).count()
assert negatives.hard_negatives(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % 100 == 0).count()
"""


def test_executors_need_no_copy_of_the_package(tmp_path):
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    arguments = [str(Path(__file__).parents[2]), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")]
    done = subprocess.run([sys.executable, "-c", SCRIPT, *arguments], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
