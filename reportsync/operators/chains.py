"""Traverse linked lists of any length using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reportsync.operators.joins import skew_join
from reportsync.scratch import materialize


def traverse_chains(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from a start node, with their 1-based ``step`` and cumulative ``weight_before``.

    ``nodes`` has a unique ``node``, its ``successor`` (null for a terminal node), a ``weight`` and
    ``is_start``. Chains from different start nodes must be disjoint; a chain may contain a cycle.

    Each iteration doubles the jump distance of every pointer, so a chain of n nodes takes about log2(n)
    joins and is never collected into a single task.
    """
    state = materialize(
        nodes.select(
            "node",
            "successor",
            F.col("weight").cast("bigint").alias("weight"),
            F.when(F.col("is_start"), F.lit(1).cast("bigint")).alias("step"),
            F.when(F.col("is_start"), F.lit(0).cast("bigint")).alias("weight_before"),
        )
    )
    jump_distance = 1
    while True:
        observation = Observation()
        state = materialize(
            _pointer_jump(state, jump_distance).observe(
                observation, F.max("step").alias("longest")
            )
        )
        jump_distance *= 2
        if (observation.get["longest"] or 0) < jump_distance:
            return state.filter(F.col("step").isNotNull()).select(
                "node", "step", "weight_before"
            )


def _pointer_jump(state: DataFrame, jump_distance: int) -> DataFrame:
    """Double each chain's visited prefix and each pointer's span, both currently ``jump_distance`` nodes long."""
    reached_df = (
        state.filter(F.col("step").isNotNull() & F.col("successor").isNotNull())
        .groupBy(F.col("successor").alias("node"))
        .agg(
            (F.min("step") + jump_distance).alias("arrival"),
            F.min_by(F.col("weight_before") + F.col("weight"), "step").alias(
                "weight_at_arrival"
            ),
        )
    )
    successors_df = state.select(
        F.col("node").alias("target"),
        F.col("successor").alias("beyond"),
        F.col("weight").alias("weight_beyond"),
    )
    # Join terminal nodes to themselves so that the many null successors do not skew one partition.
    return (
        skew_join(
            state.withColumn("target", F.coalesce("successor", "node")),
            successors_df,
            ["target"],
            spread_by="node",
        )
        .join(reached_df, "node", "left")
        .select(
            "node",
            F.col("beyond").alias("successor"),
            F.when(
                F.col("beyond").isNotNull(), F.col("weight") + F.col("weight_beyond")
            ).alias("weight"),
            F.coalesce("step", "arrival").alias("step"),
            F.coalesce("weight_before", "weight_at_arrival").alias("weight_before"),
        )
    )
