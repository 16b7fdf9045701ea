"""Language identification with a small byte-level convolutional network."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import column, literal
from featuremill.llm.batches import (
    map_slices,
    lengths_to_offsets,
    null_to_empty,
    offsets_to_segment_ids,
    unpack_binary,
)
from featuremill.llm.words import SPACE

log = logging.getLogger("featuremill")

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

WINDOW_BYTES = 96
WINDOWS_PER_BATCH = 64
SLICE_BYTES = 1 << 20

WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageNetwork:
    """A classifier with convolutions of several widths over one-hot bytes, per-window max pooling and a softmax layer.

    Each filter bank in ``filters`` has shape (width, 256, channels).
    """

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @property
    def margin(self) -> int:
        """Number of context bytes on each side of a window, so filters see n-grams that cross its boundary."""
        return max(len(bank) for bank in self.filters) // 2

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``, the mean probability over all windows.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the network is untrained.
        Ties go to the language that sorts first.
        """
        return map_slices(
            null_to_empty(text),
            self.classify,
            "struct<language: string, score: double>",
            SLICE_BYTES,
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Classify an Arrow batch of non-null texts. See :meth:`predict`."""
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            data, offsets = unpack_binary(pc.utf8_lower(texts))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            window_offsets = lengths_to_offsets(
                -(-np.diff(offsets) // WINDOW_BYTES) * has_letter
            )
            text_indices = offsets_to_segment_ids(window_offsets)
            starts = (
                offsets[text_indices]
                + (np.arange(len(text_indices)) - window_offsets[text_indices])
                * WINDOW_BYTES
            )
            for i in range(0, len(text_indices), WINDOWS_PER_BATCH):
                rows, batch_starts = (
                    values[i : i + WINDOWS_PER_BATCH]
                    for values in (text_indices, starts)
                )
                windows = self.windows(
                    data, batch_starts, WINDOW_BYTES, offsets[rows], offsets[rows + 1]
                )
                pooled = np.hstack(
                    [_convolve(bank, windows).max(axis=0) for bank in self.filters]
                )
                window_lengths = np.minimum(
                    WINDOW_BYTES, offsets[rows + 1] - batch_starts
                )
                np.add.at(
                    totals[:, 1:],
                    rows,
                    self.probabilities(pooled) * window_lengths[:, None],
                )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=1)
        )
        scores = totals.max(axis=1) / np.maximum(
            totals.sum(axis=1), np.finfo(float).tiny
        )
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])

    def windows(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        size: int,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return one column of bytes per window, padding positions outside ``[low, high)`` with spaces."""
        indices = starts + np.arange(-self.margin, size + self.margin)[:, None]
        return np.where(
            (indices >= low) & (indices < high), data.take(indices, mode="clip"), SPACE
        ).astype(np.intp)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        """Return the softmax over languages for each row of pooled activations."""
        logits = np.maximum(pooled, 0) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each filter bank, the weights and the bias."""
        feature_maps = [_convolve(bank, windows) for bank in self.filters]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        rows = np.arange(len(labels))
        logit_grads = self.probabilities(pooled)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.split(
            (logit_grads @ self.weights.T) * (pooled > 0), len(self.filters), axis=1
        )
        filter_grads = [np.zeros(bank.shape) for bank in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            # Max pooling passes the gradient only to the position of each filter's largest activation.
            max_indices = feature_map.argmax(axis=0)
            for shift, tap_grad in enumerate(filter_grad):
                np.add.at(
                    tap_grad,
                    (
                        windows[max_indices + shift, rows[:, None]],
                        np.arange(tap_grad.shape[1]),
                    ),
                    pooled_grad,
                )
        return [
            *filter_grads,
            np.maximum(pooled, 0).T @ logit_grads,
            logit_grads.sum(axis=0),
        ]


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, window, channel). With one-hot input, each tap is a table lookup."""
    num_positions = len(windows) - len(bank) + 1
    activations = bank[0].take(windows[:num_positions], axis=0)
    for shift in range(1, len(bank)):
        activations += bank[shift].take(windows[shift : shift + num_positions], axis=0)
    return activations


def _train(
    network: LanguageNetwork,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on random windows, cropped to random lengths so the model also learns short texts."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    parameters = [*network.filters, network.weights, network.bias]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        sizes = np.minimum(
            rng.integers(2, WINDOW_BYTES // 2, len(rows)),
            offsets[rows + 1] - offsets[rows],
        )
        starts = rng.integers(offsets[rows], offsets[rows + 1] - sizes + 1)
        gradients = network.gradients(
            network.windows(data, starts, sizes.max(), starts, starts + sizes),
            labels[rows],
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sample_training_excerpts(
    labelled: DataFrame, max_texts: int, excerpt_chars: int, seed: int
) -> pa.Table:
    """Sample up to ``max_texts`` excerpts at random offsets, roughly balanced across languages with enough texts.

    Sampling uses a hash of the text, so it is independent of partitioning and duplicate texts count once.
    """
    language_counts = (
        labelled.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    start = 1 + text_hash % F.greatest(F.lit(1), F.length("text") - excerpt_chars + 1)
    sort_key = (
        text_hash.cast("double")
        * literal(dict(language_counts), "map<string, bigint>")[F.col("language")]
    )
    excerpts = labelled.where("text != ''").select(
        sort_key.alias("turn"),
        "language",
        F.substring("text", start, F.lit(excerpt_chars)).alias("text"),
    )
    # The sort key estimates a text's rank within its language, so drop texts far past the limit before the shuffle.
    candidates = excerpts.where(F.col("turn") < 4.0 * max_texts * 2**63).distinct()
    return candidates.orderBy("turn", "language").limit(max_texts).toArrow()


def fit_language_network(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_texts: int = 8000,
    excerpt_chars: int = 512,
    widths: Sequence[int] = (2, 3, 5),
    channels: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageNetwork:
    """Train a classifier for the languages in ``label`` on one excerpt from each of up to ``max_texts`` documents.

    The sample holds at most ``max_texts * excerpt_chars`` characters; increase ``excerpt_chars`` to train on full
    texts. Rows without a label or text are skipped. If none remain, the network always predicts ``und``.
    """
    labelled = docs.select(
        column(text).cast("string").alias("text"),
        column(label).cast("string").alias("language"),
    )
    sample = _sample_training_excerpts(
        labelled.where("language IS NOT NULL"), max_texts, excerpt_chars, seed
    )
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = LanguageNetwork(
        languages.tolist(),
        [
            rng.normal(0, 0.1, (width, 256, channels)).astype(np.float32)
            for width in widths
        ],
        rng.normal(0, 0.1, (len(widths) * channels, len(languages))),
        np.zeros(len(languages)),
    )
    if len(labels):
        _train(network, sample["text"].combine_chunks(), labels, steps, rng)
    return network


def filter_by_language(
    docs: DataFrame,
    network: LanguageNetwork,
    min_score: float = 0.5,
    languages: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages. With that default, an untrained network cannot reject any
    language, so a warning is logged and every text containing a letter is kept.
    """
    if not (languages or network.languages):
        log.warning(
            "no language has labelled texts, so no text is rejected for its language"
        )
        return docs.where(column(text).rlike(r"\p{L}"))
    pred = network.predict(column(text))
    return docs.where(
        pred["language"].isin(list(languages or network.languages))
        & (pred["score"] >= min_score)
    )
