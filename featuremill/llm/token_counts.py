"""Exact token counts of every prefix of a text, for SentencePiece BPE models.

The dynamic programming algorithm relies on two properties of BPE. Removing the last token of an encoding leaves the
encoding of the shorter text, and a token sequence is a valid encoding if and only if every adjacent pair encodes to
itself. So only one piece ending at a position can follow the last token of the preceding prefix, extending its count.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featuremill.functions.expressions import column
from featuremill.llm.batches import (
    WordCache,
    split_rows,
    concat_lists,
    value_lengths,
    map_slices,
    null_to_empty,
    cache_per_worker,
    read_vocabulary,
    unpack_binary,
)
from featuremill.llm.words import SPACE
from featuremill.operators.matrices import to_lists

DEFAULT_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 4 << 20
MAX_CACHED_PAIRS = 1 << 18

# The SentencePiece space marker, and a sentinel code point that appears in no piece.
SPACE_MARK = "▁"
BOUNDARY_SENTINEL = "\U0010ffff"

# Unsupported model types and normalisation rules produce mismatched counts on this text.
PROBE_TEXT = (
    " Uncharacteristically  sesquipedalian ﬁligree,\t2048 é́龘 aaaaaaa hahahah\n "
)


class PrefixTokenCounter:
    """Counts prefix tokens for one model. Counting calls SentencePiece only on pairs of pieces, never on full texts."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(processor.vocab_size())
            if not any(check(token_id) for check in reserved_checks)
        }
        # Map each prefix of a piece to its suffixes that are themselves pieces, longest first.
        prefixes = {
            piece[:size] for piece in self.ids for size in range(len(piece) + 1)
        }
        self.endings = {
            prefix: tuple(
                prefix[i:] for i in range(len(prefix)) if prefix[i:] in self.ids
            )
            for prefix in prefixes
        }
        self.can_follow = lru_cache(MAX_CACHED_PAIRS)(self._can_follow)
        self.steps = WordCache(self._steps, pa.list_(pa.int32()))

    def require_supported(self) -> None:
        """Raise unless the model is BPE with byte fallback, dummy prefix, no normalisation and no cross-word pieces."""
        expected = [
            len(self.library.encode(PROBE_TEXT[:size]))
            for size in range(len(PROBE_TEXT) + 1)
        ]
        if (
            any(" " in piece.lstrip(" ") for piece in self.ids)
            or self.count(pa.array([PROBE_TEXT]))[0].as_py() != expected
        ):
            raise ValueError(
                "only word-wise BPE models with byte fallback and without normalisation are supported"
            )

    def _can_follow(self, previous: str, piece: str) -> bool:
        return (
            self.library.encode(BOUNDARY_SENTINEL + previous + piece)[-1]
            == self.ids[piece]
        )

    def _steps(self, words: pa.Array) -> pa.ListArray:
        """Return per-character token count deltas for each word. Words are sorted to reuse work on common prefixes."""
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order).cast(pa.string())
        suffix_pieces = self.endings
        can_follow = self.can_follow
        all_deltas = array("i")
        deltas = array("i")
        prefix = ""
        # One entry per prefix: its longest suffix that can start a piece, its last token, and its token count.
        table = [("", "", 0)]
        for word in words.to_pylist():
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del table[len(prefix) + 1 :], deltas[len(prefix) :]
            for char in word[len(prefix) :]:
                suffix, _, previous_count = table[-1]
                suffix += char
                while suffix not in suffix_pieces:
                    suffix = suffix[1:]
                for piece in suffix_pieces[suffix]:
                    _, previous_piece, count = table[-len(piece)]
                    if can_follow(previous_piece, piece):
                        count += 1
                        break
                else:
                    piece = char
                    count = previous_count + len(char.encode())
                table.append((suffix, piece, count))
                deltas.append(count - previous_count)
            all_deltas.extend(deltas)
            prefix = word
        return to_lists(
            np.frombuffer(all_deltas, np.int32), pc.utf8_length(words).to_numpy()
        ).take(np.argsort(order))

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of the first 0, 1, 2, ... code points of each non-null text."""
        data, offsets = unpack_binary(
            pc.binary_replace_slice(
                pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
            )
        )
        is_space = data == SPACE
        words, word_offsets = split_rows(
            data, offsets, is_space & ~np.roll(is_space, 1)
        )
        deltas = concat_lists(self.steps(words), word_offsets)
        starts = deltas.offsets.to_numpy()[:-1]
        counts = deltas.values.to_numpy().copy()
        counts[starts[1:]] -= np.add.reduceat(counts, starts, dtype=np.int32)[:-1]
        np.cumsum(counts, out=counts)
        # The first position is the model's dummy prefix space, which is not added to an empty text.
        counts[starts] = 0
        return to_lists(counts, value_lengths(deltas))


def with_prefix_counts(
    docs: DataFrame,
    model: str | None = None,
    text: str = "text",
    output: str = "prefix_tokens",
) -> DataFrame:
    """Add or replace the array column ``output``, where element ``i`` is the token count of the first ``i`` code points.

    Counts match SentencePiece's encoding of that prefix alone, without BOS or EOS tokens. Null and empty texts get
    ``[0]``. Rows are processed independently, with no shuffle.
    """
    model_bytes = read_vocabulary(docs.sparkSession, model, DEFAULT_MODEL)
    PrefixTokenCounter(model_bytes).require_supported()
    get_counter = cache_per_worker(docs.sparkSession, model_bytes, PrefixTokenCounter)
    counts = map_slices(
        null_to_empty(column(text)),
        lambda texts: get_counter().count(texts),
        "array<int>",
        SLICE_BYTES,
    )
    return docs.withColumn(output, counts)


def total_tokens(prefix_counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_counts, -1)


def count_prefix_tokens(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    return F.get(prefix_counts, F.least(F.lit(n_chars), F.size(prefix_counts) - 1))


def max_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or -1 for a negative budget.

    Counts can decrease when a character completes a longer piece, so the search runs backwards from the end.
    """
    within_budget = F.transform(F.reverse(prefix_counts), lambda count: count <= budget)
    pos_from_end = F.when(total_tokens(prefix_counts) <= budget, 1).otherwise(
        F.array_position(within_budget, True)
    )
    return F.when(F.lit(budget) < 0, -1).otherwise(F.size(prefix_counts) - pos_from_end)
