"""Byte-level BPE implemented in SQL. Tasks encode and decode using a worker-local, in-memory DuckDB database."""

from __future__ import annotations

import base64
from dataclasses import dataclass
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.batches import (
    WordCache,
    split_rows,
    concat_lists,
    value_lengths,
    map_slices,
    lengths_to_offsets,
    null_to_empty,
    offsets_to_segment_ids,
    pack_binary,
    cache_per_worker,
    read_vocabulary,
    iter_slice_ranges,
    unpack_binary,
)
from featuremill.llm.words import byte_level_chunks, match_offsets
from featuremill.operators.matrices import to_lists

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

SLICE_BYTES = 4 << 20
SLICE_TOKENS = 2 << 20
ROWS_PER_QUERY = 1 << 18
LONG_WORD_BYTES = 256
CACHE_BYTES = 16 << 20

# Each row is a token covering bytes [start, stop) of a word. A merge extends the pair's right row and drops the left.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE symbols(word, start, stop, token, following, done) AS (
  SELECT word, start, start + 1, token, following, false FROM letters
  UNION ALL (
    WITH best AS (
      SELECT word, min(rank) AS merged,
        (min((rank::BIGINT << 32) + start) & 4294967295)::INT AS opening,
        (min((rank::BIGINT << 32) + stop) & 4294967295)::INT AS seam
      FROM symbols JOIN merges ON token = head AND following = tail WHERE NOT done GROUP BY word)
    SELECT word, if(start = seam, opening, start), stop, if(start = seam, merged, token),
      if(stop = opening, merged, following), merged IS NULL
    FROM symbols LEFT JOIN best USING (word) WHERE NOT done AND start IS DISTINCT FROM opening))
SELECT start, token FROM symbols WHERE done
"""

# Merging one pair per iteration is quadratic in word length, so long words merge all occurrences at once. This is
# equivalent: a merge only creates higher-rank pairs, so the other occurrences would be merged next, left to right.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE symbols(word, start, token, done) AS (
  SELECT word, start, token, false FROM letters
  UNION ALL (
    WITH pairs AS (
      SELECT word, start, token, lead(token) OVER along AS following, row_number() OVER along AS place
      FROM symbols WHERE NOT done WINDOW along AS (PARTITION BY word ORDER BY start)),
    ranked AS (
      SELECT pairs.*, rank, min(rank) OVER (PARTITION BY word) AS merged
      FROM pairs LEFT JOIN merges ON token = head AND following = tail),
    chosen AS (
      SELECT word, place, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
      FROM ranked WHERE rank = merged),
    apart AS (
      SELECT word, place, true AS contracts FROM chosen
      QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0)
    SELECT word, start, if(contracts, merged, token), merged IS NULL
    FROM ranked LEFT JOIN apart USING (word, place)
      ANTI JOIN (SELECT word, place + 1 AS place FROM apart) USING (word, place)))
SELECT start, token FROM symbols WHERE done
"""

DECODE_WORDS_SQL = """
SELECT list(piece ORDER BY place) AS pieces FROM tokens JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a tiktoken ranks file, where each line holds a base64-encoded token and its rank."""
    return {
        base64.b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, content.strip().splitlines())
    }


def build_merge_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Build a ``(left, right, rank)`` row per multi-byte token, deriving the pair by applying lower-rank merges."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 bytes")
    merges = []
    for piece, rank in ranks.items():
        parts = [piece[start : start + 1] for start in range(len(piece))]
        while len(parts) > 2:
            min_rank, index = min(
                (ranks.get(left + right, rank), i)
                for i, (left, right) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"the ranks are no merge order: token {rank} is not made of two earlier ones"
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 2:
            merges.append((ranks[parts[0]], ranks[parts[1]], rank))
    return np.array(merges, np.int32).reshape(-1, 3)


class SqlCodec:
    """Per-worker BPE codec backed by DuckDB. Words are deduplicated, then queried in bounded batches."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray):
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(
            pa.table(dict(zip(("head", "tail", "rank"), merges.T)))
        ).create("merges")
        vocabulary = {
            "token": pa.array(ranks.values(), pa.int32()),
            "piece": pa.array(ranks.keys(), pa.binary()),
        }
        self.database.from_arrow(pa.table(vocabulary)).create("vocabulary")
        self.byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.can_touch = np.zeros((256, 256), bool)
        for left, right in {pair for piece in ranks for pair in pairwise(piece)}:
            self.can_touch[left, right] = True
        self.is_known, self.opens_word = np.zeros((2, max(ranks.values()) + 2), bool)
        self.is_known[list(ranks.values())] = True
        self.opens_word[[rank for piece, rank in ranks.items() if piece[:1] < b"0"]] = (
            True
        )
        self.encoded = WordCache(self._encode_chunks, pa.list_(pa.int32()), CACHE_BYTES)
        self.decoded = WordCache(self._decode_words, pa.binary(), CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        chunks, row_offsets = byte_level_chunks(texts)
        return concat_lists(self.encoded(chunks), row_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        if not (
            in_vocab := self.is_known.take(tokens.view(np.uint32), mode="clip")
        ).all():
            raise ValueError(f"the vocabulary has no token {tokens[~in_vocab][0]}")
        words, row_offsets = split_rows(
            tokens, lengths_to_offsets(value_lengths(ids)), self.opens_word[tokens]
        )
        data, offsets = unpack_binary(self.decoded(words))
        return pack_binary(data, offsets[row_offsets])

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self.database.register(view_name, table)
        return self.database.sql(sql).to_arrow_table()

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = unpack_binary(chunks)
        # No merge can span a byte pair that occurs in no token. Splitting there breaks up most long regex matches.
        is_boundary = np.concatenate(
            [[True], ~self.can_touch[data[:-1], data[1:]], [True]]
        )
        is_boundary[match_offsets(chunks)] = True
        word_offsets = np.flatnonzero(is_boundary)
        merged_ids = np.full(len(data), -1, np.int32)
        for start, stop in iter_slice_ranges(np.diff(word_offsets), ROWS_PER_QUERY):
            span = slice(word_offsets[start], word_offsets[stop])
            self._merge(
                data[span],
                word_offsets[start : stop + 1] - span.start,
                merged_ids[span],
            )
        token_starts = np.flatnonzero(merged_ids >= 0)
        return to_lists(
            merged_ids[token_starts], np.diff(np.searchsorted(token_starts, offsets))
        )

    def _merge(
        self, data: np.ndarray, word_offsets: np.ndarray, merged_ids: np.ndarray
    ) -> None:
        """Apply BPE merges to each word, writing each final token id to ``merged_ids`` at its starting byte offset."""
        tokens = self.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[word_offsets[1:] - 1] = -1
        word_ids = offsets_to_segment_ids(word_offsets).astype(np.int32)
        token_starts = np.arange(len(data), dtype=np.int32)
        byte_table = pa.table(
            {
                "word": word_ids,
                "start": token_starts,
                "token": tokens,
                "following": next_tokens,
            }
        )
        is_long = (np.diff(word_offsets) > LONG_WORD_BYTES)[word_ids]
        for sql, mask in (
            (MERGE_LEFTMOST_PAIR_SQL, ~is_long),
            (MERGE_ALL_OCCURRENCES_SQL, is_long),
        ):
            if mask.any():
                result = self._query(sql, "letters", byte_table.filter(mask))
                merged_ids[result["start"].to_numpy()] = result["token"].to_numpy()

    def _decode_words(self, words: pa.Array) -> pa.Array:
        decoded = []
        for start, stop in iter_slice_ranges(value_lengths(words) // 4, ROWS_PER_QUERY):
            tokens, offsets = unpack_binary(words[start:stop], np.int32)
            table = pa.table(
                {
                    "word": offsets_to_segment_ids(offsets),
                    "place": np.arange(len(tokens)),
                    "token": tokens,
                }
            )
            data, byte_offsets = unpack_binary(
                self._query(DECODE_WORDS_SQL, "tokens", table)["pieces"]
                .combine_chunks()
                .flatten()
            )
            decoded.append(pack_binary(data, byte_offsets[offsets]))
        return pa.concat_arrays(decoded)


@dataclass
class BytePairEncoding:
    """BPE column functions for the ranks file at ``path``. Uses no special tokens and requires no shuffle."""

    spark: SparkSession
    path: str | None = None

    def __post_init__(self) -> None:
        ranks = parse_ranks(read_vocabulary(self.spark, self.path, DEFAULT_RANKS))
        self._codec = cache_per_worker(
            self.spark,
            (ranks, build_merge_table(ranks)),
            lambda tables: SqlCodec(*tables),
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        get_codec = self._codec
        return map_slices(
            null_to_empty(text),
            lambda texts: get_codec().encode(texts),
            "array<int>",
            SLICE_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Null yields empty bytes; unknown ids raise."""
        get_codec = self._codec
        non_null_ids = F.coalesce(ids, F.array()).cast("array<int>")
        return map_slices(
            non_null_ids,
            lambda id_lists: get_codec().decode(id_lists),
            "binary",
            SLICE_TOKENS,
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single UDF pass, returning a struct of token ``ids`` and ``decoded`` bytes."""
        get_codec = self._codec

        def encode_decode(texts: pa.Array) -> pa.StructArray:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "decoded"]
            )

        return map_slices(
            null_to_empty(text),
            encode_decode,
            "struct<ids: array<int>, decoded: binary>",
            SLICE_BYTES,
        )
