"""Array representation of a fitted MLlib random forest, for vectorised scoring tree by tree instead of row by row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession

from featuremill.models.tree_growth import Tree
from featuremill.operators.matrices import batch_infer
from featuremill.runtime import new_scratch_path

NODE_COLUMNS = [
    "treeID AS tree_no",
    "nodeData.id AS node",
    "nodeData.leftChild AS left",
    "nodeData.rightChild AS right",
    "greatest(nodeData.split.featureIndex, 0L) AS feature",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), double('inf')) AS threshold",
    "nodeData.impurityStats AS weights",
]


def _normalise_columns(weights: np.ndarray) -> np.ndarray:
    """Divide each column by its sum, leaving zero-sum columns unchanged."""
    totals = sum(weights)
    return weights / np.where(totals, totals, 1)


def _build_tree(nodes: pd.DataFrame) -> Tree:
    """Build a tree from ``nodes`` in depth-first order, reindexing them so that siblings are adjacent."""
    internal_nodes = nodes[nodes.left >= 0]
    order = np.concatenate([[0], internal_nodes[["left", "right"]].to_numpy().ravel()])
    nodes = nodes.iloc[order]
    child = order.argsort()[np.where(nodes.left >= 0, nodes.left, nodes.node)]
    return Tree(
        nodes.feature.to_numpy(),
        nodes.threshold.to_numpy(),
        child,
        _normalise_columns(np.stack(nodes.weights, axis=1)),
    )


@dataclass(frozen=True)
class ArrayForest:
    """A random forest whose leaves hold class probabilities. Features must be finite and continuous."""

    trees: Sequence[Tree]

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> ArrayForest:
        """Convert ``model`` by saving it and reading its nodes back, since MLlib does not expose them to Python."""
        model.save(path := new_scratch_path(spark, "forest"))
        nodes = (
            spark.read.parquet(f"{path}/data")
            .selectExpr(*NODE_COLUMNS)
            .toArrow()
            .sort_by("node")
            .to_pandas()
        )
        return cls(
            [_build_tree(tree_nodes) for _, tree_nodes in nodes.groupby("tree_no")]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities for a matrix of feature vectors. The results are bit-identical to MLlib's."""
        columns = np.ascontiguousarray(features.T)
        return _normalise_columns(sum(tree.predict(columns) for tree in self.trees)).T

    def score(self, vectors: Column) -> Column:
        """Return an array column with the class :meth:`probabilities` of each vector."""
        return batch_infer(vectors, lambda: self.probabilities)
