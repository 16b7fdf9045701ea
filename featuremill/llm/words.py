"""Vectorised word tokenization and n-gram hashing utilities."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from featuremill.llm.batches import (
    split_rows,
    value_lengths,
    lengths_to_offsets,
    unpack_binary,
)

SPACE = ord(" ")

# The base of the polynomial rolling hash over words, and the multipliers of the SplitMix64 finaliser.
ROLLING_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Pre-tokenization regex for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace and return the flattened words with each text's offset into them."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_word = value_lengths(words) > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[lengths_to_offsets(value_lengths(token_lists))],
    )


def byte_level_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into chunks that a byte-level BPE tokenizer encodes independently.

    Boundaries fall before a space that is not followed by whitespace, and between an ASCII letter and a comma or full
    stop. No match of ``SPLIT_PATTERN`` spans such a boundary or depends on the text beyond it.
    """
    data, offsets = unpack_binary(texts)
    is_chunk_start = np.zeros(len(data), bool)
    space_indices = np.flatnonzero(data[:-1] == SPACE)
    is_non_space = (np.arange(256) > SPACE) & ~np.isin(
        np.arange(256), UNICODE_SPACE_LEAD_BYTES
    )
    is_chunk_start[space_indices] = is_non_space[data[space_indices + 1]]
    is_chunk_start[offsets[offsets > 0] - 1] = False
    is_letter = (data[:-1] | 32) - ord("a") < 26
    is_chunk_start[1:] |= is_letter & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return split_rows(data, offsets, is_chunk_start)


def match_offsets(chunks: pa.Array) -> np.ndarray:
    """Return the byte offsets of the ``SPLIT_PATTERN`` matches across all chunks. The matches cover every byte."""
    matches = map(
        regex.compile(SPLIT_PATTERN).findall,
        chunks.cast(pa.string()).to_numpy(zero_copy_only=False),
    )
    return lengths_to_offsets(
        value_lengths(pa.array(chain.from_iterable(matches), pa.string()))
    )
