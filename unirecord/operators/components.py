"""Connected components of a graph given by its edges, in few rounds whatever the graph's shape."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from unirecord.session import cut_lineage


def _finish(edges: DataFrame) -> DataFrame:
    """Components of a small graph, by union-find in one task: ``node``, ``label``."""
    kind = edges.schema["a"].dataType.simpleString()
    result = edges.sparkSession.createDataFrame([], f"node {kind}, label {kind}").schema
    arrow = to_arrow_schema(result)

    def run(batches: Iterator) -> Iterator:
        parent: dict = {}

        def root(v):
            while parent[v] != v:
                parent[v] = v = parent[parent[v]]
            return v

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                parent.setdefault(a, a)
                parent.setdefault(b, b)
                low, high = sorted((root(a), root(b)))
                parent[high] = low
        nodes = list(parent)
        for i in range(0, len(nodes), 100_000):
            part = nodes[i:i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, arrow[0].type), pa.array([root(v) for v in part], arrow[1].type)], schema=arrow)

    return edges.select("a", "b").coalesce(1).mapInArrow(run, result)


def connected_components(edges: DataFrame, last_edges: int = 0) -> DataFrame:
    """``node`` and ``component``, the smallest node connected to it, for every node on an edge.

    ``edges`` has the columns ``a`` and ``b``; direction, loops and repeated edges don't matter, and
    edges with a null end are ignored. Each round, every node chooses the neighbour that comes first in
    a new random order, and joins the one which that neighbour chose. What is left is a smaller graph
    with the same components: its nodes shrink by a constant factor a round, for long chains as for
    large stars. Rounds end when no edge is left. Joins are sort-merge joins: so many small broadcast
    tables would pile up in the driver. A caller with little driver memory can let one task finish the
    work once no more than ``last_edges`` are left, which saves the last rounds and their plans.
    """
    both = edges.where("a is not null and b is not null").select("a", "b")
    loops = both.where("a = b").select(F.col("a").alias("node")).distinct()
    left = cut_lineage(both.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while left.count() > last_edges:
        order = F.xxhash64(F.col("b"), F.lit(len(steps)))
        ways = left.union(left.select("b", "a"))
        nearest = ways.groupBy("a").agg(F.min(F.struct(order.alias("order"), F.col("b"))).alias("first")).select(
            F.col("a").alias("node"), F.col("first.b").alias("near"))
        # Two nodes that chose each other take the smaller one, so every component loses a node at least.
        step = cut_lineage(nearest.join(nearest.toDF("near", "next").hint("merge"), "near").select(
            "node", F.when(F.col("next") == F.col("node"), F.least("node", "near")).otherwise(F.col("next")).alias("label")))
        steps.append(step)
        moved = left.join(step.toDF("a", "to_a").hint("merge"), "a").join(step.toDF("b", "to_b").hint("merge"), "b").where("to_a != to_b")
        left = cut_lineage(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    labels = _finish(left) if last_edges else left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    for number, step in reversed(list(enumerate(steps))):
        later = labels.toDF("label", "final").hint("merge")
        labels = step.join(later, "label", "left").select("node", F.coalesce("final", "label").alias("label"))
        if number % 3 == 0:  # keeps plans short
            labels = cut_lineage(labels)
    if steps:
        smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
        labels = labels.join(smallest.hint("merge"), "label").select("node", F.col("component").alias("label"))
    alone = loops.join(labels, "node", "left_anti").select("node", F.col("node").alias("label"))
    return labels.unionByName(alone).withColumnRenamed("label", "component")
