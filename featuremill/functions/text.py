"""Word splitting, span lookup and Jaccard similarity. Positions are zero-based code point offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches Unicode whitespace (including non-breaking spaces) and the four ASCII information separators.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

# Jaccard similarity is undefined for two empty word sets, so use a neutral score.
EMPTY_JACCARD = 0.5


def normalize_whitespace(text: Column, prefix_space: bool = False) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null is treated as empty."""
    normalized = F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return F.concat(F.lit(" "), normalized) if prefix_space else normalized


def words(text: Column) -> Column:
    """Split text into words on whitespace. Null is treated as empty."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def locate_span(text: Column, span_text: Column) -> tuple[Column, Column]:
    """Return the ``[start, end)`` offsets of the first match of ``span_text``, including one preceding space if any.

    Both offsets are null if ``span_text`` is empty or not found.
    """
    match_start = (
        F.when(span_text != "", F.nullif(F.position(span_text, text), F.lit(0))) - 1
    )
    has_leading_space = (match_start > 0) & (F.substring(text, match_start, 1) == " ")
    return match_start - has_leading_space.cast("int"), match_start + F.length(
        span_text
    )


def word_index_at(clean_text: Column, position: Column) -> Column:
    """Return the index of the word at ``position``. Every word must be preceded by exactly one space."""
    return F.regexp_count(F.left(clean_text, position + 1), F.lit(" ")) - 1


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def word_set(text: Column) -> Column:
    """Return the distinct lowercased words in the text."""
    return F.array_distinct(words(lower_case(text)))


def set_overlap(left: Column, right: Column) -> dict[str, Column]:
    """Return the intersection size, union size and Jaccard similarity of two sets."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    jaccard = F.coalesce(
        F.try_divide(intersection_size, union_size), F.lit(EMPTY_JACCARD)
    )
    return {"n_shared": intersection_size, "n_union": union_size, "jaccard": jaccard}


def word_jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' lowercased word sets."""
    return set_overlap(word_set(left), word_set(right))["jaccard"]
