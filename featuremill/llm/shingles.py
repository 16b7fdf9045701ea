"""Compute word shingles and their document frequencies across the corpus.

Texts are hash-partitioned into blocks and shingles into buckets, both of bounded size. A block sends each bucket its
distinct shingles and their counts, packed into one row, and receives the totals for those that occur in at least two
texts. A shingle found in every text is thus shuffled once per block, and one found in a single text costs four bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuremill.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    pack_binary,
    iter_slice_ranges,
    unpack_binary,
)
from featuremill.llm.words import ROLLING_HASH_BASE, factorize, mix64, split_words

MIN_BLOCK_BYTES = 1 << 18
MAX_BLOCK_BYTES = 6 << 20
SLICE_BYTES = 2 << 20

SHINGLE_COUNTS_SCHEMA = "bucket bigint, block bigint, tags binary, counts binary"


class ShingleSet(NamedTuple):
    """A text's distinct shingle count, and the hashes and frequencies of the shingles it shares with other texts."""

    size: int
    shared: np.ndarray
    frequencies: np.ndarray


def _window_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad each text so that one shorter than the width still gets a single window containing all its words.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], width), 0
    )
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= ROLLING_HASH_BASE
        hashes += padded[shift : shift - width]
    hashes = mix64(hashes)
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their offsets.

    ``texts`` must be non-empty and contain no nulls.
    """
    slices = iter_slice_ranges(value_lengths(texts), SLICE_BYTES)
    windows = [
        row
        for start, stop in slices
        for row in _window_hashes(texts[start:stop], width)
    ]
    hashes = np.concatenate(windows)
    offsets = lengths_to_offsets(np.fromiter(map(len, windows), np.int64))
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _pack_bucket_tags(hashes: np.ndarray, bucket_count: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its tag within that bucket into the low 32 bits."""
    return (hashes >> 32) * np.uint64(bucket_count) >> 32 << 32 | hashes & 0xFFFFFFFF


def _deduplicate_by_key(block: pa.Table) -> pa.Table:
    node_order = np.argsort(block["node"].to_numpy())
    first_indices = node_order[
        np.unique(
            factorize(block["key"].combine_chunks())[node_order], return_index=True
        )[1]
    ]
    return block if len(first_indices) == len(block) else block.take(first_indices)


def _count_block_shingles(block: pa.Table, width: int, bucket_count: int) -> pa.Table:
    hashes, _ = shingle_sets(block["text"].combine_chunks(), width)
    bucket_tags, counts = np.unique(
        _pack_bucket_tags(hashes, bucket_count), return_counts=True
    )
    bucket_ids = (bucket_tags >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=bucket_count))
    packed_columns = {
        "tags": pack_binary(bucket_tags.astype(np.uint32), offsets),
        "counts": pack_binary(counts.astype(np.uint32), offsets),
    }
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            **packed_columns,
        }
    )


def _aggregate_bucket_counts(tallies: pa.Table) -> pa.Table:
    (tags, offsets), (counts, _) = (
        unpack_binary(tallies[name], np.uint32) for name in ("tags", "counts")
    )
    codes = factorize(tags)
    totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.uint32).max).astype(
        np.uint32
    )[codes]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = [
        tallies["bucket"],
        tallies["block"],
        pack_binary(tags[shared_indices], offsets),
        pack_binary(totals[shared_indices], offsets),
    ]
    return pa.table(columns, tallies.column_names).filter(np.diff(offsets) > 0)


def _build_sets_with_frequencies(
    block: pa.Table, shared_counts: pa.Table, width: int, bucket_count: int
) -> list[ShingleSet]:
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), width)
    (tags, tag_offsets), (totals, _) = (
        unpack_binary(shared_counts[name], np.uint32) for name in ("tags", "counts")
    )
    bucket_tags = (
        np.repeat(
            shared_counts["bucket"].to_numpy().astype(np.uint64), np.diff(tag_offsets)
        )
        << 32
        | tags
    )
    match_indices = (
        pc.index_in(
            _pack_bucket_tags(hashes, bucket_count), value_set=pa.array(bucket_tags)
        )
        .fill_null(-1)
        .to_numpy()
    )
    shared_indices = np.flatnonzero(match_indices >= 0)
    shared = hashes[shared_indices]
    frequencies = totals[match_indices[shared_indices]]
    spans = zip(
        np.diff(offsets).tolist(),
        pairwise(np.searchsorted(shared_indices, offsets).tolist()),
    )
    return [
        ShingleSet(size, shared[start:stop], frequencies[start:stop])
        for size, (start, stop) in spans
    ]


def map_shingle_sets(
    texts: DataFrame,
    total_bytes: int,
    width: int,
    function: Callable[[pa.Table, list[ShingleSet]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``function`` to each block of rows, deduplicated by ``key``, and the shingle sets of their ``text``.

    Deduplication keeps the row with the smallest ``node``. If two shingles' tags collide, their frequencies are summed.
    This is consistent across all texts, and a frequency of 1 is always exact.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        1,
        math.ceil(total_bytes / MAX_BLOCK_BYTES),
        min(4 * parallelism, total_bytes // MIN_BLOCK_BYTES),
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(partition_count))
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(_deduplicate_by_key(block), width, partition_count)

    def apply_to_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        block = _deduplicate_by_key(block)
        return function(
            block,
            _build_sets_with_frequencies(block, shared_counts, width, partition_count),
        )

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_shingles, SHINGLE_COUNTS_SCHEMA
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, SHINGLE_COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )
