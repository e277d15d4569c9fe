"""Connected components and ties: results that must not depend on a graph's shape or on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from unirecord.operators import components
from unirecord.operators.components import connected_components
from unirecord.operators.idgraph import connected_components as clusters
from unirecord.session import cut_lineage


def rounds_of(monkeypatch, edges):
    """The components of a graph, and how many tables were written to find them: three a round."""
    written = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: written.append(1) or cut_lineage(df))
    return connected_components(edges), len(written) // 3


def test_long_chain_with_its_smallest_id_last(spark, monkeypatch):
    chain = spark.range(1, 1000).select((F.col("id") + 1000).alias("a"), F.when(F.col("id") == 999, 5).otherwise(F.col("id") + 1001).alias("b"))
    found, rounds = rounds_of(monkeypatch, chain)
    assert found.count() == 1000 and [r[0] for r in found.select("component").distinct().collect()] == [5]
    assert rounds <= 12


def test_large_star_takes_few_rounds(spark, monkeypatch):
    star = spark.range(1, 100_001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    found, rounds = rounds_of(monkeypatch, star)
    assert found.where("component = 0").count() == 100_001
    assert rounds <= 3


def test_components_of_loops_and_separate_edges(spark):
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("x", "y"), ("l", "l"), (None, "z")], "a string, b string")
    assert {tuple(r) for r in connected_components(edges).collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x"), ("l", "l")}
    nodes = spark.createDataFrame([("a",), ("alone",)], "node string")
    got = {r.node: (r.cluster_id, r.cluster_size) for r in clusters(nodes, edges.where("a is not null").toDF("src", "dst")).collect()}
    assert got["c"] == ("a", 3) and got["alone"] == ("alone", 1)
