"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.storage import stored

EDGES = "node long, low long"


def _forest(batches):
    """Replaces the edges of a partition by links from each node to the smallest one it reaches."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.get(top, top) != top:
            top = parent[top]
        while parent.get(node, node) != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    nodes = [node for node in parent if root(node) != node]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(node) for node in nodes], pa.int64())], ["node", "low"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node with an edge to another; the component is its smallest node.

    `edges` holds two columns of integers. Each pass links all larger neighbours of a node
    to its smallest one, then all smaller ones, until nothing changes; the number of passes
    grows with the logarithm of the longest chain. Loops and repeated edges are harmless.
    """
    a, b = (F.col(name) for name in edges.columns)
    links = stored(edges.where(a != b).select(a, b).mapInArrow(_forest, EDGES).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy(F.col("node").alias("centre")).agg(F.min("low").alias("least"))
        large = (
            both.join(lowest, F.col("node") == F.col("centre")).where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("least", "centre").alias("low")).distinct()
        )
        lowest = large.groupBy(F.col("node").alias("centre")).agg(F.min("low").alias("least"))
        small = large.join(lowest, F.col("node") == F.col("centre"))
        links = stored(
            small.select("node", F.col("least").alias("low"))
            .union(small.where(F.col("low") != F.col("least")).select(F.col("low"), "least")).distinct(),
            "links",
        )
        row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == row or row[0] == 0:
            return links.union(links.select("low", "low").distinct()).toDF("node", "component")
        state = row
