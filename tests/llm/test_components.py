"""Connected components against a walk through the same graph, with a hub, a long path, loops and NULLs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardstar.llm.components import connected_components, join_hubs_apart


def test_components(spark, tmp_path):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1060), 60)
    edges = [(500, k) for k in range(400, 3000, 7)] + list(zip(path, path[1:])) + [(5, 5), (None, 7), (8, None), (9, 3), (3, 9), (3, 9)]
    component = {k: k for edge in edges for k in edge if None not in edge and edge[0] != edge[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in component and b in component and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5), str(tmp_path / "links")).collect()
    assert len(found) == len(component) and {tuple(r) for r in found} == set(component.items())
    assert connected_components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "none")).count() == 0


def test_hubs_keep_every_row(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    values = rows.groupBy("k").agg(F.max("v").alias("most"), F.count("*").alias("n"))
    found = {tuple(r) for r in join_hubs_apart(rows, values, "k", 5000).collect()}
    assert found == {(0 if v < 3000 else v, v, max(v, 2999)) for v in range(5000)}
