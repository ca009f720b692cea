"""Assign node ids in a distributed trie that is too large for a single task.

Strings are range-partitioned, and each task builds the trie for one partition. Any node shared by two partitions
lies on the path of some partition's first string. These few boundary paths get their ids first, and each task
seeds its trie with the two that bound its partition. Two prefixes therefore share an id if and only if they are
equal, without hashing, and the cost per string is linear in its length.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.scratch import materialize
from reportsync.shipping import ship_package

ROOT_NODE = 0
LETTERS_PER_SLICE = 1_000_000

_NODE_BITS = 36


class Trie:
    """A trie that assigns increasing ids to new nodes, starting from ``first_node``."""

    def __init__(self, first_node: int):
        self._first_node = first_node
        self._children: dict[tuple[int, str], int] = {}

    def graft(self, text: str, path: list[int]) -> None:
        """Insert ``text`` using the node ids that another trie assigned to it."""
        self._children.update(zip(zip(path, text), path[1:]))

    def path(self, text: str) -> list[int]:
        """Insert ``text`` and return the node id of each prefix, from the empty prefix to the full string."""
        children, nodes = self._children, [ROOT_NODE]
        for char in text:
            nodes.append(
                children.setdefault((nodes[-1], char), self._first_node + len(children))
            )
        return nodes


def build_trie_paths(
    words: DataFrame, text_col: Column, chars_per_partition: int = LETTERS_PER_SLICE
) -> DataFrame:
    """Return each row's ``word_id`` and ``path``, the node ids of all prefixes of its non-null ``text_col``."""
    sc = words.sparkSession.sparkContext
    ship_package(words.sparkSession)
    text_df = words.select("word_id", text_col.alias("spelling"))
    total_chars = text_df.select(F.sum(F.length("spelling"))).first()[0] or 0
    num_partitions = max(
        sc.defaultParallelism, math.ceil(total_chars / chars_per_partition)
    )
    partitioned_df = materialize(
        text_df.repartitionByRange(num_partitions, "spelling").withColumn(
            "slice", F.spark_partition_id()
        )
    )

    boundary_trie = Trie(ROOT_NODE + 1)
    lower_bounds = sorted(
        partitioned_df.groupBy("slice").agg(F.min("spelling")).collect()
    )
    boundary_paths = [(text, boundary_trie.path(text)) for _, text in lower_bounds]
    bounds = sc.broadcast(
        {
            partition_id: boundary_paths[i : i + 2]
            for i, (partition_id, _) in enumerate(lower_bounds)
        }
    )

    def assign_node_ids(key: tuple, table: pa.Table) -> pa.Table:
        partition_id = key[0].as_py()
        trie = Trie((partition_id + 1) << _NODE_BITS)
        for bound in bounds.value[partition_id]:
            trie.graft(*bound)
        # Sort so that node ids are deterministic across task retries.
        table = table.sort_by("spelling")
        paths = map(trie.path, table["spelling"].to_pylist())
        return pa.table(
            {"word_id": table["word_id"], "path": pa.array(paths, pa.list_(pa.int64()))}
        )

    grouped = partitioned_df.repartitionById(num_partitions, "slice").groupBy("slice")
    return grouped.applyInArrow(assign_node_ids, "word_id bigint, path array<bigint>")
