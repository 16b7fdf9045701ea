"""Test that pruning distant centroids does not change the nearest centroid or its distance."""

import numpy as np
import pytest

from featuremill.operators.distances import nearest_centres


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (0.1, 1e9), (1e-162, 0), (5e153, 0), (1e200, 0)]
)
def test_nearest_centres_match_brute_force(scale, shift):
    points, centroids = np.split(
        np.random.default_rng(0).integers(3, size=(540, 9)) * float(scale) + shift,
        [500],
    )
    points[0, 0], points[1, 1] = np.nan, np.inf
    with np.errstate(all="ignore"):
        squared_distances = np.stack(
            [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
        )
        actual = nearest_centres(points, centroids)
    np.testing.assert_equal(
        actual,
        (squared_distances.argmin(axis=1), np.sqrt(squared_distances.min(axis=1))),
    )
