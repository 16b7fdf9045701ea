"""Batch scoring of held-out folds exactly matches MLlib's row-by-row probabilities."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors

from featuremill.models.array_forest import ArrayForest
from featuremill.models.settings import ForestSettings
from featuremill.models.trees import TrainingSet, cross_validate, fit_classifier

CLASSES = [0, 1, 2, 7]


@pytest.fixture(scope="module")
def data(spark):
    features_df = spark.range(600).selectExpr(
        "id", "sin(id) AS a", "double(id % 5) AS b", "int(id % 2) AS fold"
    )
    labeled_df = features_df.selectExpr(
        "*", "if(hash(id) % 4 = 0, int(id % 3), int(a > 0.3) + int(b > 2)) AS y"
    )
    return TrainingSet.of(labeled_df, ["id"], ["a", "b"], ["y", "fold"])


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(n_trees=12, balanced=True),
        ForestSettings(n_trees=2, min_leaf=400),
    ],
)
def test_fold_probabilities_match_mllib_without_calling_transform(
    data, settings, monkeypatch
):
    model = fit_classifier(data.where("fold = 0"), "y", settings, CLASSES)
    expected = sorted(
        model.transform_vectors(data.rows.where("fold = 1"))
        .select("id", "probs")
        .collect()
    )
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("scored row by row"),
    )
    result_df = cross_validate(data, "y", CLASSES, [settings], 2).where("fold = 1")
    assert (
        len(expected) == 300
        and sorted(result_df.select("id", "probs").collect()) == expected
    )


def test_probabilities_match_mllib_at_split_thresholds(spark, data):
    model = fit_classifier(data, "y", ForestSettings(n_trees=3, max_depth=3)).member
    forest = ArrayForest.of(spark, model)
    thresholds = np.concatenate(
        [tree.threshold[np.isfinite(tree.threshold)] for tree in forest.trees]
    )
    rows = np.concatenate([thresholds, np.nextafter(thresholds, np.inf)])[
        :, None
    ].repeat(2, axis=1)
    expected = [model.predictProbability(Vectors.dense(row)).toArray() for row in rows]
    np.testing.assert_array_equal(forest.probabilities(rows), expected)
