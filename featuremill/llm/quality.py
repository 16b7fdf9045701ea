"""Repetition-based text quality metrics and filters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from featuremill.functions.expressions import column
from featuremill.llm.batches import (
    value_lengths,
    map_slices,
    lengths_to_offsets,
    null_to_empty,
    offsets_to_segment_ids,
    segment_sums,
    unpack_binary,
)
from featuremill.llm.words import ROLLING_HASH_BASE, factorize, mix64, split_words

SYMBOLS = b"#*$%&|<>"
SLICE_BYTES = 1 << 20
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "line_chars",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. All are inclusive, so a text exactly at a threshold passes.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    windows of ``repeat_window`` words. The other rules cap the percentage of characters in repeated n-grams of each
    length, in duplicate lines, and in symbols. Every occurrence of a repeated n-gram counts, including the first, so a
    threshold of 30 allows 15 percent of a text to appear twice.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_percents: Mapping[int, int] = field(
        default_factory=lambda: {3: 60, 5: 40, 8: 35, 10: 30}
    )
    max_line_percent: int = 20
    max_symbol_percent: int = 10


def _per_text_value_ids(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return well-mixed IDs that are equal if and only if the values are equal and belong to the same text."""
    return mix64(
        ((offsets_to_segment_ids(offsets) + 1) << 32 | factorize(values)).astype(
            np.uint64
        )
    )


def _repeated_ngram_masks(
    word_ids: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with a mask of the words covered by a repeated n-gram.

    Each window's rolling hash extends that of the shorter window, and windows that no longer repeat are pruned.
    A window that crosses into the next text never repeats, because word IDs are specific to each text.
    """
    padded = np.append(word_ids, np.zeros(max(lengths), np.uint64))
    starts = np.arange(len(word_ids))
    hashes = word_ids
    hashed_length = 1
    for length in sorted(set(lengths)):
        for offset in range(hashed_length, length):
            hashes = hashes * ROLLING_HASH_BASE + padded[starts + offset]
        codes = factorize(hashes)
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        hashed_length = length
        is_covered = np.zeros(len(word_ids), bool)
        for offset in range(length):
            is_covered[starts + offset] = True
        yield length, is_covered


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lengths_to_offsets(value_lengths(lines_per_text))
    has_word = value_lengths(pc.ascii_trim_whitespace(lines)) > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(_per_text_value_ids(lines, offsets), return_index=True)[1]
    ] = False
    line_lengths = pc.utf8_length(lines).to_numpy()
    return {
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "line_chars": segment_sums(line_lengths * has_word, offsets),
        "dup_line_chars": segment_sums(line_lengths * is_duplicate, offsets),
    }


def _fields(rules: QualityRules) -> list[str]:
    return [
        *COUNT_COLUMNS,
        *(f"dup_{length}gram_chars" for length in sorted(rules.max_ngram_percents)),
    ]


def measure_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    """Compute the metrics used by :func:`assess_quality` for a batch of non-null texts."""
    data, byte_offsets = unpack_binary(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    words, word_offsets = split_words(texts)
    word_lengths = pc.utf8_length(words).to_numpy()
    metrics = {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(word_lengths, word_offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        **_measure_lines(texts),
    }
    ngram_lengths = [rules.repeat_window, *rules.max_ngram_percents]
    for length, is_covered in _repeated_ngram_masks(
        _per_text_value_ids(words, word_offsets), ngram_lengths
    ):
        covered_indices = np.flatnonzero(is_covered)
        covered_offsets = np.searchsorted(covered_indices, word_offsets)
        metrics[f"dup_{length}gram_chars"] = segment_sums(
            word_lengths[covered_indices], covered_offsets
        )
        if length == rules.repeat_window:
            metrics["n_repeat_words"] = np.diff(covered_offsets)
    return pa.StructArray.from_arrays(
        [metrics[name] for name in _fields(rules)], _fields(rules)
    )


def assess_quality(
    text: Column, rules: QualityRules = QualityRules()
) -> dict[str, Column]:
    """Return the quality metrics of the full text by name, followed by the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace, and characters are counted as code points. Lines are split on line feeds, and
    blank lines are ignored. A null or blank text scores 0 on every metric and is not kept.
    """
    schema = "struct<" + ", ".join(f"{name}: bigint" for name in _fields(rules)) + ">"
    metrics = map_slices(
        null_to_empty(text), partial(measure_texts, rules=rules), schema, SLICE_BYTES
    )

    def is_within_limit(numerator: str, max_percent: int, denominator: str) -> Column:
        return 100 * metrics[numerator] <= max_percent * metrics[denominator]

    passes_base = (metrics["n_words"] >= rules.min_words) & is_within_limit(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    checks = [
        *(
            is_within_limit(f"dup_{length}gram_chars", limit, "word_chars")
            for length, limit in rules.max_ngram_percents.items()
        ),
        is_within_limit("dup_line_chars", rules.max_line_percent, "line_chars"),
        is_within_limit("n_symbols", rules.max_symbol_percent, "word_chars"),
    ]
    flags = {"base_failed": ~passes_base, "kept": reduce(and_, checks, passes_base)}
    return {name: metrics[name] for name in _fields(rules)} | flags


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows whose text passes all rules, unchanged. Rows are evaluated independently, without a shuffle."""
    return docs.where(assess_quality(column(text), rules)["kept"])
