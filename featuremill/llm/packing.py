"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed the capacity."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuremill.functions.expressions import column, literal, quoted
from featuremill.llm.batches import (
    WordCache,
    concat_lists,
    value_lengths,
    lengths_to_offsets,
    null_to_empty,
    offsets_to_segment_ids,
    pack_binary,
    cache_per_worker,
    read_vocabulary,
    iter_slice_ranges,
    unpack_binary,
)
from featuremill.llm.packing_plan import PackingPattern, plan_patterns
from featuremill.llm.words import byte_level_chunks, match_offsets
from featuremill.operators.matrices import to_lists
from featuremill.runtime import checkpoint, new_scratch_path
from featuremill.sources.tables import create_local_dataframe

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 8 << 20
PIECES_PER_SALT_BUCKET = 512
SALT_BUCKET_SKEW_THRESHOLD = 4 * PIECES_PER_SALT_BUCKET

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points starting at 256.
IS_PRINTABLE = np.array([byte != 32 and chr(byte).isprintable() for byte in range(256)])
BYTE_TO_UNICODE = np.where(
    IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~IS_PRINTABLE)
).astype("<u2")

SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


class ChunkTokenizer:
    """A ``tokenizers`` wrapper that caches the encoding of each distinct word when words tokenise independently."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.cache = WordCache(self._encode_chunks, pa.list_(pa.uint32()))
        added_tokens = self.library.get_added_tokens_decoder().values()
        self.added = "|".join(re.escape(token.content) for token in added_tokens)
        pre_tokenizer = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        self.is_word_wise = (
            self.library.normalizer is None
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(set(token.content) & set(" ,.") for token in added_tokens)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode words by calling the underlying model directly, which is twice as fast as the full pipeline."""
        data, offsets = unpack_binary(chunks)
        mapped_text = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        word_offsets = match_offsets(chunks)
        tokenize = self.library.model.tokenize
        ids = array("I")
        ends = [0]
        for start, stop in pairwise(word_offsets.tolist()):
            ids.extend([token.id for token in tokenize(mapped_text[start:stop])])
            ends.append(len(ids))
        return to_lists(
            np.frombuffer(ids, np.uint32),
            np.diff(np.take(ends, np.searchsorted(word_offsets, offsets))),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token ids as ``tokenizers`` for each non-null text, without adding BOS or EOS tokens."""
        if not self.is_word_wise:
            return self._encode_whole(texts)
        chunks, chunk_offsets = byte_level_chunks(texts)
        ids = concat_lists(self.cache(chunks), chunk_offsets)
        # The few texts that contain an added token, such as an end-of-text marker, fall back to the full pipeline.
        fallback_rows = (
            np.flatnonzero(pc.match_substring_regex(texts, self.added))
            if self.added
            else []
        )
        if len(fallback_rows):
            take_indices = np.arange(len(texts))
            take_indices[fallback_rows] = len(texts) + np.arange(len(fallback_rows))
            ids = pa.concat_arrays(
                [ids, self._encode_whole(texts.take(fallback_rows))]
            ).take(take_indices)
        return ids

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.list_(pa.uint32()),
        )


def _split_token_ids(
    keys: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> list[pa.Array | np.ndarray]:
    doc_lengths = value_lengths(ids).astype(np.int64) + 1
    tokens = np.insert(
        ids.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
    ).astype("<u4", copy=False)
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    stops = (
        doc_lengths[doc_idx]
        - (piece_offsets[doc_idx + 1] - 1 - np.arange(len(doc_idx))) * capacity
    )
    starts = np.maximum(stops - capacity, 0)
    lengths = stops - starts
    return [
        keys.take(doc_idx),
        piece_idx.astype(np.int32),
        starts,
        lengths,
        pack_binary(tokens, lengths_to_offsets(lengths)),
    ]


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary: str | None = None,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split into ``capacity``-token pieces; only the first may be shorter.

    Returns ``key``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields only the end token. Keys may be null or duplicated: each row
    is treated as a separate document.
    """
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(
        spark, read_vocabulary(spark, vocabulary, DEFAULT_VOCABULARY), ChunkTokenizer
    )
    output_columns = [key, "piece", "start", "length", "ids"]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            for start, stop in iter_slice_ranges(value_lengths(texts), SLICE_BYTES):
                ids = get_tokenizer().encode(texts[start:stop])
                yield pa.record_batch(
                    _split_token_ids(keys[start:stop], ids, capacity, end_id),
                    output_columns,
                )

    key_type = docs.schema[key].dataType.simpleString()
    schema = (
        f"{quoted(key)} {key_type}, piece int, start bigint, length bigint, ids binary"
    )
    return docs.select(
        column(key).alias("key"), null_to_empty(column(text)).alias("text")
    ).mapInArrow(tokenize_batches, schema)


def _allocate_slots(patterns: Sequence[PackingPattern]) -> Iterator[dict[str, int]]:
    """Map rank ranges of the pieces of each length to their slots in the packing patterns."""
    allocated: Counter[int] = Counter()
    sequence_id = 0
    for _, copies, lengths in patterns:
        offset = 0
        for length, per_seq in sorted(lengths.items(), reverse=True):
            ranks = {
                "first_rank": allocated[length],
                "end_rank": allocated[length] + copies * per_seq,
            }
            yield {
                "length": length,
                **ranks,
                "each": per_seq,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            allocated[length] = ranks["end_rank"]
            offset += length * per_seq
        sequence_id += copies


def _rank_pieces_by_length(
    pieces: DataFrame, counts: dict[int, int], capacity: int
) -> DataFrame:
    """Assign stored pieces a zero-based rank within each length, salting to keep window partitions small.

    The salt (``lane``) comes from a hash of the row. If duplicate rows skew a bucket, pieces of that length are salted
    by file name and row index instead.
    """
    num_buckets = literal(
        [
            1 + counts.get(length, 0) // PIECES_PER_SALT_BUCKET
            for length in range(capacity + 1)
        ],
        "array<bigint>",
    )

    def assign_salt_buckets(salt_hash: Column) -> tuple[DataFrame, DataFrame]:
        hashed = pieces.select(
            "length", F.struct("*").alias("row"), salt_hash.alias("draw")
        )
        bucketed = hashed.withColumn(
            "lane", F.pmod("draw", num_buckets[F.col("length").cast("int")])
        )
        return bucketed, checkpoint(bucketed.groupBy("length", "lane").count())

    salted, sizes = assign_salt_buckets(F.xxhash64("*"))
    skewed = [
        row.length
        for row in sizes.where(F.col("count") > SALT_BUCKET_SKEW_THRESHOLD)
        .select("length")
        .distinct()
        .collect()
    ]
    if skewed:
        file_metadata = pieces.metadataColumn("_metadata")
        position_hash = F.xxhash64(
            file_metadata["file_name"], file_metadata["row_index"]
        )
        salted, sizes = assign_salt_buckets(
            F.when(F.col("length").isin(skewed), position_hash).otherwise(
                F.xxhash64("*")
            )
        )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = sizes.select("length", "lane", preceding_count.alias("ahead"))
    numbered = salted.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")),
    )
    return numbered.join(bucket_offsets, ["length", "lane"]).selectExpr(
        "length", "row", "ahead + place - 1 AS rank"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing pieces contiguously. Every row must have a ``length``.

    Only the piece count per length is collected to the driver. The resulting plan, whose size depends only on
    ``capacity``, is broadcast, and each piece is matched to a slot by its length and rank. Duplicate rows each get
    their own slot, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    scratch_path = new_scratch_path(spark, "pieces")
    pieces = pieces.drop("sequence_id", "offset")
    pieces.write.parquet(scratch_path, compression="zstd")
    pieces = spark.read.schema(pieces.schema).parquet(scratch_path)

    counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    slots = create_local_dataframe(
        spark, list(_allocate_slots(plan_patterns(counts, capacity))), SLOT_SCHEMA
    )
    with_slots = _rank_pieces_by_length(pieces, counts, capacity).join(
        F.broadcast(slots), "length"
    )
    return with_slots.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus piece ``keys`` and ``lengths`` for attention masks.

    Null keys and duplicate pieces are preserved. Other columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", column(key).alias("key"), "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.key AS keys",
            "parts.length AS lengths",
        )
    )
