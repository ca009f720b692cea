"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.llm.frames import materialize_narrow
from reportsync.operators.joins import skew_join
from reportsync.scratch import materialize
from reportsync.shipping import ship_package

MAX_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES, seed: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the (``a``, ``b``) edges, ignoring self-loops.

    A component is identified by one of its nodes. Each round contracts every node into whichever of itself and
    its neighbours comes first in a random order, shrinking the graph by a constant factor regardless of topology.
    Once at most ``max_task_edges`` edges remain, a single task runs union-find on them. To limit skew,
    high-degree nodes are partially aggregated before shuffles and salted in joins.
    """
    ship_package(edges.sparkSession)
    canonical_edges = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize_narrow(canonical_edges.distinct())
    if edges.count() <= max_task_edges:
        return materialize(
            edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
        )

    neighbours = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    min_hash_neighbour = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    parents = materialize_narrow(
        neighbours.groupBy("node").agg(min_hash_neighbour.alias("parent"))
    )
    with_parent_a = skew_join(edges, parents.toDF("a", "new_a"), ["a"], spread_by="b")
    contracted = skew_join(
        with_parent_a, parents.toDF("b", "new_b"), ["b"], spread_by="a"
    ).selectExpr("new_a AS a", "new_b AS b")
    parent_components = connected_components(
        contracted, max_task_edges, seed + 1
    ).withColumnRenamed("node", "parent")
    labelled = skew_join(
        parents, parent_components, ["parent"], "left", spread_by="node"
    )
    return materialize_narrow(
        labelled.select("node", F.coalesce("component", "parent").alias("component"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
