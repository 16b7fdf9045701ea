"""Hyperparameters for tree ensembles, and a helper for selecting the best score."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from featuremill.models.binning import MAX_BORDERS
from featuremill.operators.splits import SEED

GROWTH_POLICIES = BY_LEVEL, BEST_FIRST, SYMMETRIC = (
    "by_level",
    "best_first",
    "symmetric",
)
SAMPLING_METHODS = UNIFORM, BAYESIAN, BY_GRADIENT = "uniform", "bayesian", "by_gradient"

# Sentinel depth that no tree can reach.
UNLIMITED_DEPTH = 1 << 30


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters shared by forests and boosters.

    Each feature has at most ``max_bins`` split thresholds. With ``balanced``, every class has the same total weight.
    """

    n_trees: int = 100
    max_depth: int = 8
    min_leaf: int = 1
    max_bins: int = 32
    balanced: bool = False
    seed: int = SEED

    def __post_init__(self):
        if min(self.n_trees, self.max_depth, self.min_leaf, self.max_bins) < 1:
            raise ValueError(
                f"trees, depth, leaf size and bins must be at least 1: {self}"
            )

    @property
    def n_bins(self) -> int:
        """The number of bins per feature, capped so that a bin index fits in one byte."""
        return min(self.max_bins, MAX_BORDERS) + 1


@dataclass(frozen=True)
class ForestSettings(TreeSettings):
    """Hyperparameters for MLlib's random forest."""


@dataclass(frozen=True)
class LargeForestSettings(TreeSettings):
    """Hyperparameters for a random forest stored as a table, which supports hundreds of trees of any depth.

    Nodes with fewer than ``min_split`` rows are not split. Every other node considers ``sqrt(n_features)`` features for
    classification, or a third of the features for regression.
    """

    min_split: int = 2


@dataclass(frozen=True)
class BoostingSettings(TreeSettings):
    """Hyperparameters for gradient-boosted trees.

    A split's gain must exceed ``min_gain``. The ``growth`` policy selects splits until there are ``max_leaves`` leaves:
    ``by_level`` takes the best splits level by level, ``best_first`` always splits the best leaf at any depth, and
    ``symmetric`` applies one split condition per level to all nodes where it yields a gain. When a node's candidate
    splits are ranked, their gains get exponential noise with mean ``split_noise``, which decays with the cumulative
    learning rate.

    Each tree samples a ``feature_share`` of the features, and each level samples a ``level_share`` of those. Rows are
    resampled every ``trees_per_draw`` trees using the ``sampling`` method: ``uniform`` keeps a ``row_share`` of them;
    ``bayesian`` keeps all, with exponential weights; ``by_gradient`` keeps the rows with large gradients and an
    upweighted ``row_share`` of the rest.

    ``leaf_penalty`` (L2) is added to each leaf's Hessian sum, which shrinks the values of leaves with little data.
    ``step_penalty`` (L1) soft-thresholds the gradient sum, which sets such values to zero.
    With validation rows, training stops before ``n_trees`` once loss or AUC has not improved for ``patience`` trees.
    """

    n_trees: int = 1000
    max_depth: int = 4
    min_leaf: int = 5
    max_leaves: int | None = None
    min_gain: float = 0.0
    leaf_penalty: float = 1.0
    learning_rate: float = 0.2
    row_share: float = 1.0
    feature_share: float = 1.0
    level_share: float = 1.0
    positive_weight: float = 1.0
    patience: int = 100
    stop_by_auc: bool = False
    growth: str = BY_LEVEL
    split_noise: float = 0.0
    sampling: str = UNIFORM
    trees_per_draw: int = 1
    step_penalty: float = 0.0

    def __post_init__(self):
        super().__post_init__()
        if self.growth not in GROWTH_POLICIES or self.sampling not in SAMPLING_METHODS:
            raise ValueError(
                f"growth must be one of {GROWTH_POLICIES} and sampling one of {SAMPLING_METHODS}: {self}"
            )
        if (
            min(
                self.leaf_penalty,
                self.step_penalty,
                self.split_noise,
                self.trees_per_draw - 1,
            )
            < 0
        ):
            raise ValueError(
                f"penalties and noise cannot be negative, and a draw serves a tree at least: {self}"
            )


def best_score_index(scores: Sequence[float | None], higher_is_better: bool) -> int:
    """Return the index of the best score, taking the first on ties. ``None`` scores rank last."""
    sign = -1 if higher_is_better else 1
    return min(
        range(len(scores)),
        key=lambda index: math.inf if scores[index] is None else sign * scores[index],
    )
