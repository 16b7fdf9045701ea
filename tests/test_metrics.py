"""Test metrics and their averaging against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from featuremill.functions.sequences import smoothed_cross_entropy
from featuremill.operators.metrics import classification_report, one_vs_rest_auc


def test_macro_and_micro_auc(spark):
    rows = [
        (0, [0.6, 0.3, 0.1]),
        (0, [0.3, 0.4, 0.3]),
        (1, [0.3, 0.5, 0.2]),
        (2, [0.5, 0.3, 0.2]),
    ]
    result = one_vs_rest_auc(
        spark.createDataFrame(rows, "truth int, probs array<double>"), F.col("truth")
    ).first()
    # Macro: 2.5/4, 3/3 and 1.5/3 concordant pairs per class. Micro: the positives outrank 8, 4, 7.5 and 1.5 of 8 negatives.
    assert result == (4, pytest.approx(21 / 32), pytest.approx((0.625 + 1 + 0.5) / 3))


def test_classification_report_with_a_class_that_is_never_predicted(spark):
    df = spark.createDataFrame(
        [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)], "truth int, guess int"
    )
    report = {
        row.entry: row[1:]
        for row in classification_report(df, "truth", "guess").collect()
    }
    assert report == {
        "0": pytest.approx((1, 2 / 3, 0.8, 3, 0.6)),
        "1": pytest.approx((1 / 3, 1, 0.5, 1, 0.6)),
        "2": pytest.approx((0, 0, 0, 1, 0.6)),
        "macro": pytest.approx((4 / 9, 5 / 9, 1.3 / 3, 5, 0.6)),
        "weighted": pytest.approx((2 / 3, 0.6, 0.58, 5, 0.6)),
    }


def test_smoothed_cross_entropy_normalizes_and_handles_out_of_range_targets(spark):
    targets = [F.lit(target).cast("int") for target in (0, 1, 3, None)]
    losses = (
        spark.range(1)
        .select(
            *(
                smoothed_cross_entropy(F.lit([1.0, 0.5, 0.5]), target_col)
                for target_col in targets
            )
        )
        .first()
    )
    # Probabilities 1/2, 1/4 and 1/4 have log losses of 1, 2 and 2 bits, so the smoothing term is 0.1 * 5/3 bits.
    assert (
        losses[:3]
        == pytest.approx([math.log(2) * (bits + 1 / 6) for bits in (0.9, 1.8, 0)])
        and losses[3] is None
    )
