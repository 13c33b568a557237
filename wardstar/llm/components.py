"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is a hub.
HUB_SHARE = 1000


def join_hubs_apart(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """`rows` with the columns of `values`, which has a row for each key and says in `n` how many rows have it.

    Hubs would each fill a task of an ordinary join. As `total` is the number of rows, there are
    fewer than HUB_SHARE of them, so their values go to every task instead and their rows stay where they are.
    """
    hub = F.col("n") > total / HUB_SHARE
    hubs, others = F.broadcast(values.where(hub).drop("n")), values.where(~hub).drop("n")
    return rows.join(hubs, key).unionByName(rows.join(hubs, key, "left_anti").join(others, key))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b of one orderable type).

    The component is its smallest node. Every round points each node's larger
    neighbours, then the node itself, at the smallest neighbour known, until
    nothing changes; paths shorten by half or more, so rounds grow with the
    logarithm of the longest path. Each round is written under `folder`, which
    cuts the lineage. Loops and rows with NULL are ignored.
    """
    spark = edges.sparkSession
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, step = None, 0
    while True:
        links.write.parquet(f"{folder}/round={step}")
        links = spark.read.parquet(f"{folder}/round={step}")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a))")).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen, step = state, step + 1
        upward = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = links.union(upward).groupBy("a").agg(F.min("b").alias("least"), F.count_if(F.col("b") > F.col("a")).alias("n"))
        least = least.select("a", F.least("a", "least").alias("least"), "n")
        larger = join_hubs_apart(upward, least, "a", state[0]).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        moved = join_hubs_apart(larger, least, "a", state[0]).where("b <> least")
        links = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).distinct()
