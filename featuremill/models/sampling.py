"""Row sampling and sample weights for boosted trees. Each row's random value is independent of the other rows."""

from __future__ import annotations

import numpy as np

from featuremill.models.settings import BAYESIAN, UNIFORM, BoostingSettings
from featuremill.models.tree_growth import hash_to_uniform

# Weights are quantized to multiples of this step so that their sums do not depend on summation order.
WEIGHT_STEP = 2.0**-10


def row_random_values(
    settings: BoostingSettings, row_hashes: np.ndarray, tree_no: int
) -> np.ndarray:
    """Return a pseudorandom value in [0, 1) for each row, which changes every ``trees_per_draw`` trees."""
    return hash_to_uniform(
        row_hashes, settings.seed, tree_no // settings.trees_per_draw
    )


def sample_rows(
    settings: BoostingSettings, row_hashes: np.ndarray, rows: np.ndarray, tree_no: int
) -> np.ndarray:
    """Return a uniform sample of ``rows`` for a tree, or all of them for the weight-based sampling methods."""
    if settings.sampling != UNIFORM or settings.row_share >= 1:
        return rows
    return rows.compress(
        row_random_values(settings, row_hashes.take(rows), tree_no) < settings.row_share
    )


def row_weights(
    settings: BoostingSettings, random_values: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Return random sample weights with mean 1, so that sums over any node are unbiased. Weight 0 excludes a row.

    The Bayesian bootstrap (Rubin, 1981) uses exponential weights. Otherwise, rows are sampled with a probability based
    on their ``errors`` (scaled so that 1 is the error of an untrained model) and weighted by its inverse.
    """
    if settings.sampling == BAYESIAN:
        weights = -np.log1p(-random_values)
    else:
        keep_prob = errors.clip(settings.row_share, 1)
        weights = (random_values < keep_prob) / keep_prob
    return np.rint(weights / WEIGHT_STEP) * WEIGHT_STEP
