"""Utilities for processing Arrow text columns on executors with bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featuremill.sources.storage import read_bytes

Content = TypeVar("Content")
Built = TypeVar("Built")

MAX_VOCABULARY_BYTES = 64 << 20
MAX_CACHE_BYTES = 32 << 20


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer vocabulary from ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        path = "file:" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], default_name)
        )
    return read_bytes(spark, path, MAX_VOCABULARY_BYTES)


def cache_per_worker(
    spark: SparkSession, content: Content, factory: Callable[[Content], Built]
) -> Callable[[], Built]:
    """Broadcast small ``content`` and return a task-side getter that caches ``factory(content)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. Nulls have length 0."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def iter_slice_ranges(
    lengths: np.ndarray, slice_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, stop)`` row ranges whose lengths sum to about ``slice_size``. Rows are never split."""
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // slice_size, prepend=-1)
    )
    return pairwise([*slice_starts.tolist(), len(lengths)])


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null string or binary values into a flat ``dtype`` array and its row offsets."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``flat``. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_rows(
    flat: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split rows wherever ``is_boundary`` is true, returning the segments and each row's offset into them."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return pack_binary(flat, segment_offsets), np.searchsorted(segment_offsets, offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment defined by ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, in slices of about ``slice_size`` bytes or list elements."""

    @F.arrow_udf(result_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in iter_slice_ranges(value_lengths(batch), slice_size):
                yield func(batch[start:stop])

    return apply_in_slices(values)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


class WordCache:
    """Memoizes ``compute`` per distinct word, since most words in a corpus recur frequently.

    When the cache exceeds ``max_bytes``, the newest half is evicted because frequent words tend to be seen first.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.binary())
        self.results = pa.array([], kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        while (
            len(self.words) and self.words.nbytes + self.results.nbytes > self.max_bytes
        ):
            n_retained = len(self.words) // 2
            self.words, self.results = (
                self.words[:n_retained],
                self.results[:n_retained],
            )
        n_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        if len(encoded.dictionary) > n_cached:
            self.results = pa.concat_arrays(
                [self.results, self.compute(encoded.dictionary[n_cached:])]
            )
            self.words = encoded.dictionary
        return self.results.take(encoded.indices[n_cached:])
