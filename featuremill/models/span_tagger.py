"""A span extraction model that selects the words expressing a text's sentiment.

Two logistic regressions score every word as the start and as the end of the span, using hashed features of the word
and its context window, each crossed with the sentiment. The highest-scoring pair with start <= end gives the span.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.text import lower_case, word_index_at, words
from featuremill.runtime import map_concurrently, repartition_for_training
from featuremill.sources.model_folders import load_model, save_model

EDGES = ("start", "end")
CONTEXT_OFFSETS = range(-2, 3)
HASH_BUCKETS = 1 << 18

# Matches trailing punctuation, as in "happy!"; punctuation-only tokens are kept.
TRAILING_PUNCTUATION = r"(?<=[\p{L}\p{N}])\p{P}+(?= |\z)"


def _with_stems(df: DataFrame) -> DataFrame:
    stems = words(
        F.regexp_replace(lower_case(F.col("clean_text")), TRAILING_PUNCTUATION, "")
    )
    return df.withColumn("_stems", stems)


def _context_features(
    encode: Callable[[Column], Column] = lambda feature: feature,
) -> Column:
    """Build hashed features for each word: one for the sentiment and one per word in its context window."""

    def hash_window(_: Column, index: Column) -> Column:
        context = (
            F.xxhash64("sentiment", F.lit(offset), F.get("_stems", index + offset))
            for offset in CONTEXT_OFFSETS
        )
        return F.array(*map(encode, [F.xxhash64("sentiment"), *context]))

    return F.transform("_stems", hash_window)


def find_best_span(start_scores: np.ndarray, end_scores: np.ndarray) -> tuple[int, int]:
    """Return the inclusive (start, end) indices with the highest combined score, subject to start <= end."""
    end = int((np.maximum.accumulate(start_scores) + end_scores).argmax())
    return int(start_scores[: end + 1].argmax()), end


@dataclass(frozen=True)
class SpanTagger:
    """A span extractor made of fitted start and end classifiers."""

    heads: list[LogisticRegressionModel]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_text``, a span of whole words from ``clean_text``, empty only if the text has no words.

        Rows are scored independently, without a shuffle, so this also works on streaming DataFrames.
        """
        params = [(head.coefficients.toArray(), head.intercept) for head in self.heads]
        params_bc = df.sparkSession.sparkContext.broadcast(params)

        @F.arrow_udf("array<int>")
        def predict_span(buckets: pa.Array) -> pa.Array:
            word_buckets = (
                buckets.flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, len(CONTEXT_OFFSETS) + 1)
            )
            scores = [
                -np.logaddexp(0, -weights[word_buckets].sum(axis=1) - bias)
                for weights, bias in params_bc.value
            ]
            post_scores = np.split(
                np.array(scores), np.cumsum(buckets.value_lengths())[:-1], axis=1
            )
            return pa.array(
                [find_best_span(*row) if row.size else (0, 0) for row in post_scores],
                pa.list_(pa.int32()),
            )

        # For bigint features, this matches the bucket that HashingTF assigned during training.
        span = predict_span(
            _context_features(lambda feature: F.pmod(F.hash(feature), HASH_BUCKETS))
        )
        span_words = F.slice(
            words(F.col("clean_text")), span[0] + 1, span[1] - span[0] + 1
        )
        return (
            _with_stems(df)
            .withColumn("predicted_text", F.array_join(span_words, " "))
            .drop("_stems")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both classifiers to ``path``."""
        save_model(spark, path, self.heads)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanTagger:
        """Load a tagger written by :meth:`save`."""
        return cls(load_model(spark, path)[0])


def fit_span_tagger(
    df: DataFrame, key_col: str, max_iter: int = 25, reg_param: float = 2e-3
) -> SpanTagger:
    """Fit a tagger on every word of ``clean_text`` in the posts labelled with ``span_start`` and ``span_end``."""
    labelled_df = df.where("span_start IS NOT NULL")
    text = F.col("clean_text")
    n_words = labelled_df.select(F.sum(F.size(words(text)))).first()[0]
    if not n_words:
        raise ValueError("no post has a marked span to learn from")
    words_df = _with_stems(labelled_df).select(
        key_col,
        word_index_at(text, F.col("span_start")).alias("start_word"),
        word_index_at(text, F.col("span_end") - 1).alias("end_word"),
        F.posexplode(_context_features()).alias("place", "cues"),
    )
    hasher = HashingTF(inputCol="cues", outputCol="features", numFeatures=HASH_BUCKETS)
    features_df = hasher.transform(
        repartition_for_training(
            words_df, [key_col, "place"], n_words, min_rows_per_task=100_000
        )
    )

    def fit_head(boundary: str) -> LogisticRegressionModel:
        train_df = features_df.selectExpr(
            "features", f"double(place = {boundary}_word) AS label"
        )
        return LogisticRegression(maxIter=max_iter, regParam=reg_param).fit(train_df)

    return SpanTagger(map_concurrently(df.sparkSession, fit_head, EDGES))
