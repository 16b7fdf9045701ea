"""Extract the main text of web pages by classifying text blocks with a decision tree (Kohlschütter et al., 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import column
from featuremill.llm.batches import map_slices, null_to_empty
from featuremill.llm.html_blocks import FEATURES, TEXT_FEATURES, page_blocks
from featuremill.llm.html_examples import generate_example_blocks

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Each child is another node or a boolean leaf (``True`` for main text)."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


BlockTree = SplitNode | bool


def is_main_text(tree: BlockTree, features: Sequence[float]) -> bool:
    """Predict whether a block is main text from its features."""
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the lowest sample-weighted Gini impurity of any split on one feature, and that split's threshold."""
    uniques, codes = np.unique(values, return_inverse=True)
    n_left = np.cumsum(np.bincount(codes))[:-1]
    positives_left = np.cumsum(np.bincount(codes, labels))[:-1]
    n_right = len(labels) - n_left
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    is_valid = np.minimum(n_left, n_right) >= min_samples_leaf
    return min(
        zip(impurity[is_valid], ((uniques[:-1] + uniques[1:]) / 2)[is_valid]),
        default=(np.inf, 0.0),
    )


def grow_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 7,
    min_samples_leaf: int = 12,
    text_only_depth: int = 1,
) -> BlockTree:
    """Train a decision tree classifier, pruning splits with identical branches. Empty input returns ``False``.

    Markup can be missing or misleading, so the first ``text_only_depth`` levels split only on word counts and link
    densities. Markup features are considered only below those levels.
    """
    majority_label = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    candidates = features.T[: len(TEXT_FEATURES) if text_only_depth > 0 else None]
    (impurity, threshold), feature = min(
        (_find_best_split(values, labels, min_samples_leaf), i)
        for i, values in enumerate(candidates)
    )
    if np.isinf(impurity):
        return majority_label
    left_mask = features[:, feature] <= threshold
    child_params = (max_depth - 1, min_samples_leaf, text_only_depth - 1)
    left, right = (
        grow_tree(features[mask], labels[mask], *child_params)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else SplitNode(feature, float(threshold), left, right)


def fit_block_tree(
    blocks_df: DataFrame, label_col: str = "is_main", max_rows: int = 200_000
) -> BlockTree:
    """Fit a tree on labelled blocks from :func:`extract_text_blocks`, randomly sampling at most ``max_rows`` rows."""
    train_df = blocks_df.select(
        *FEATURES, column(label_col).cast("boolean").alias("label")
    ).na.drop()
    sample = train_df.orderBy(F.rand(0)).limit(max_rows).toArrow()
    return grow_tree(
        np.column_stack([sample[name].to_numpy() for name in FEATURES]),
        sample["label"].to_numpy(),
    )


def extract_text_blocks(html: Column) -> Column:
    """Return each page's blocks as an array of structs with ``text`` and features, for inspection and labelling."""
    arrow_type = pa.list_(
        pa.struct({"text": pa.string(), **dict.fromkeys(FEATURES, pa.float64())})
    )

    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed = map(page_blocks, pages.to_pylist())
        return pa.array(
            [[(text, *map(float, row)) for text, row in zip(*page)] for page in parsed],
            arrow_type,
        )

    fields = ", ".join(f"{name}: double" for name in FEATURES)
    return map_slices(
        null_to_empty(html),
        parse_pages,
        f"array<struct<text: string, {fields}>>",
        SLICE_BYTES,
    )


def extract_main_text(html: Column, tree: BlockTree | None = None) -> Column:
    """Return all blocks of the page that ``tree`` classifies as main text, joined by spaces.

    The default tree is trained on synthetic pages. Character references are decoded and whitespace is collapsed. Null
    pages and pages without main text return an empty string. Malformed HTML is parsed on a best-effort basis and never
    raises, and inline elements never split a block. Rows are processed independently without a shuffle, so duplicate
    rows, extra columns and empty DataFrames need no special handling.
    """
    tree = grow_tree(*generate_example_blocks()) if tree is None else tree

    def extract(pages: pa.Array) -> pa.Array:
        parsed = (zip(*page_blocks(page)) for page in pages.to_pylist())
        main_texts = (
            [text for text, features in blocks if is_main_text(tree, features)]
            for blocks in parsed
        )
        return pa.array(map(" ".join, main_texts), pa.string())

    return map_slices(null_to_empty(html), extract, "string", SLICE_BYTES)
