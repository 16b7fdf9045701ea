"""Test column functions against hand-computed values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuremill.functions import arrays, rowwise, sequences, text, values
from featuremill.functions.expressions import feature_array, number, string


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_literals_round_trip_exactly(spark):
    doubles = [0.1, -1e-7, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, None]
    assert evaluate(spark, *(F.expr(number(value)) for value in doubles)) == doubles
    assert evaluate(spark, F.expr(string("it's a \\n"))) == ["it's a \\n"]


def test_row_statistics_handle_special_column_names_and_large_offsets(spark):
    names = ["前1天吃貨比(%)", "RH*Precp", "T Max.Time", "a`b"]
    row = [1e9 + 1, 1e9 + 2, 1e9 + 2, 1e9 + 10]
    statistics = rowwise.row_stats(names)
    result = (
        spark.createDataFrame([row], names)
        .select(*statistics.values(), rowwise.row_pct_rank(names))
        .first()
    )
    expected = [
        np.mean(row),
        sum(row),
        np.median(row),
        max(row),
        min(row),
        np.std(row, ddof=1),
    ]
    assert result[:6] == pytest.approx(expected, rel=1e-14)
    assert result[6] == [0.25, 0.625, 0.625, 1.0]


def test_abs_sum_and_l2_norm(spark):
    df = spark.createDataFrame(
        [(3, -4, 0), (10**18, 1, -(10**18)), (2**62, 2**62, 2**62)],
        "x long, y long, z long",
    )
    result = df.select(rowwise.abs_sum("xyz"), rowwise.l2_norm("xyz")).collect()
    assert [row[0] for row in result] == [1.0, 1.0, 3.0 * 2**62]
    assert result[0][1] == 5.0


def test_gaussian_weights_peak_in_the_middle():
    weights = rowwise.gaussian_weights(10)
    assert [weights[0], weights[5], weights[9]] == pytest.approx(
        [0.008891, 0.202349, 0.027385], abs=1e-6
    )


def test_feature_array_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="height"):
        feature_array(spark.range(1), ["id", "height"])


def test_round_half_even(spark):
    midpoints = [0.5, 1.5, 2.5]
    assert evaluate(
        spark, *(values.round_half_even(F.lit(value), 0) for value in midpoints)
    ) == [0.0, 2.0, 2.0]


def test_array_functions(spark):
    near_ties = F.lit([0.25, 0.5, 0.5 + 1e-12])
    assert evaluate(
        spark, arrays.arg_max(near_ties), arrays.arg_max(near_ties, 1e-9)
    ) == [2, 1]
    assert evaluate(
        spark, arrays.soft_vote([F.lit([1.0, 0.0]), F.lit([0.5, 0.5])])
    ) == [[0.75, 0.25]]
    assert evaluate(spark, arrays.to_tensor(F.lit(list(range(6))), 2, 3)) == [
        [[0, 3], [1, 4], [2, 5]]
    ]


def test_span_is_located_and_aligned(spark):
    start, end = text.locate_span(F.lit(" so happy today"), F.lit("happy"))
    targets = sequences.align_span(
        F.lit([0, 3, 9]),
        F.lit([3, 9, 15]),
        start,
        end,
        sequences.SequenceLayout(length=6),
    )
    assert evaluate(spark, start, end, *targets.values()) == [
        3,
        9,
        [0, 0, 0, 1, 0, 0],
        [0, 0, 0, 1, 0, 0],
    ]


def test_word_tokenization_matches_python_split(spark):
    unicode_text = "x".join(map(chr, range(1, 0x3100)))
    assert evaluate(spark, text.words(F.lit(unicode_text))) == [unicode_text.split()]


def test_word_jaccard(spark):
    pairs = [("a B", "b c"), ("", " "), ("ΟΔΟΣ İ", "οδος i̇")]
    result = evaluate(
        spark,
        *(text.word_jaccard(F.lit(first), F.lit(second)) for first, second in pairs)
    )
    assert result == pytest.approx([1 / 3, 0.5, 1.0])
