"""A random forest that MLlib fits and that scores as a plain SQL expression."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.literals import nested_literal
from reportsync.llm.frames import let

_NODE_TYPE = (
    "struct<feature: int, threshold: double, low: int, high: int, share: double>"
)
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """Each tree is a list of nodes, its root first. A leaf points at itself and has its share of positives."""

    trees: list[list[dict]]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, *, trees: int = 40, depth: int = 9, seed: int = 0
    ) -> Forest:
        """Fit to ``features``, an array of doubles, and a boolean ``label``.

        On labels of 0 and 1, splitting by variance is splitting by Gini impurity, and it leaves each leaf's
        share of positives instead of only its majority.
        """
        data = examples.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
        learner = RandomForestRegressor(
            numTrees=trees,
            maxDepth=depth,
            featureSubsetStrategy="sqrt",
            minInstancesPerNode=2,
            seed=seed,
        )
        return cls.from_model(learner.setMaxMemoryInMB(32).fit(data))

    @classmethod
    def from_model(cls, model: RandomForestRegressionModel) -> Forest:
        """Take over the trees of a fitted model whose features are all continuous."""
        fitted = []
        for tree in model.trees:
            fitted.append([])
            _parse_subtree(
                map(str.strip, tree.toDebugString.splitlines()[1:]), fitted[-1]
            )
        return cls(fitted, model.getMaxDepth())

    def probability(self, features: Column) -> Column:
        """The mean over the trees of the leaf's share of positives."""

        def leaf_share(values: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = F.get(values, node["feature"]) <= node["threshold"]
                return F.get(tree, F.when(is_low, node["low"]).otherwise(node["high"]))

            return F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.get(tree, 0), descend
            )["share"]

        def total(values: Column) -> Column:
            trees = nested_literal(self.trees, f"array<array<{_NODE_TYPE}>>")
            return F.aggregate(
                trees,
                F.lit(0.0),
                lambda shares, tree: shares + leaf_share(values, tree),
            )

        return let(features, total) / len(self.trees)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Forest:
        return cls(**json.loads(text))


def _parse_subtree(lines: Iterator[str], nodes: list[dict]) -> int:
    """Append the next subtree of MLlib's description of a tree, and return the place of its root."""
    line, place = next(lines), len(nodes)
    node = {"feature": 0, "threshold": 0.0, "low": place, "high": place, "share": 0.0}
    nodes.append(node)
    if split := _SPLIT_PATTERN.fullmatch(line):
        node.update(
            feature=int(split[1]),
            threshold=float(split[2]),
            low=_parse_subtree(lines, nodes),
        )
        next(lines)
        node["high"] = _parse_subtree(lines, nodes)
    else:
        node["share"] = float(line.removeprefix("Predict: "))
    return place
