"""Encoding of posts with a sentiment and a labelled span into fixed-length training arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.sequences import SequenceLayout, align_span, pack_sequence
from featuremill.functions.text import locate_span, normalize_whitespace
from featuremill.functions.values import map_values
from featuremill.operators.ordering import with_batch_number
from featuremill.operators.tokens import tokenize_corpus, trim_padding
from featuremill.runtime import checkpoint, get_shuffle_partitions, spread
from featuremill.sources.csv_files import read_csv
from featuremill.sources.schemas import SCHEMAS
from featuremill.sources.tables import read_table, write_table

# Token ids that tell the encoder which sentiment to look for.
SENTIMENT_IDS = {"positive": 1313, "negative": 2430, "neutral": 7974}
HAS_SENTIMENT = f"sentiment IN {tuple(SENTIMENT_IDS)}"

LAYOUT = SequenceLayout()
ARRAY_COLUMNS = [
    "input_ids",
    "attention_mask",
    "token_type_ids",
    "start_tokens",
    "end_tokens",
]
BATCH_SIZE = 32


def with_spans(posts: DataFrame) -> DataFrame:
    """Add ``clean_text`` (with a leading space), ``clean_selected``, and its offsets ``span_start`` and ``span_end``."""
    clean_text = normalize_whitespace(F.col("text"), prefix_space=True)
    clean_selected = normalize_whitespace(F.col("selected_text"))
    start, end = locate_span(F.col("clean_text"), F.col("clean_selected"))
    cleaned = posts.withColumns(
        {"clean_text": clean_text, "clean_selected": clean_selected}
    )
    return cleaned.withColumns({"span_start": start, "span_end": end})


def with_encoded_arrays(
    posts: DataFrame,
    vocabulary: str | None = None,
    layout: SequenceLayout = LAYOUT,
    gather_by: str | None = None,
) -> DataFrame:
    """Add ``ARRAY_COLUMNS`` and a ``truncated`` flag for over-length text. Posts must have a known sentiment.

    If ``gather_by`` is set, the result is partitioned by that column. The shuffle runs after tokenisation, because
    Spark does not preserve partitioning information across the tokeniser, and before padding.
    """
    sentiment_id = map_values(F.col("sentiment"), SENTIMENT_IDS)
    tokens = tokenize_corpus(with_spans(posts), "clean_text", vocabulary)
    if gather_by:
        tokens = tokens.repartition(
            get_shuffle_partitions(posts.sparkSession), gather_by
        )
    return tokens.withColumns(
        {
            **pack_sequence(F.col("token_ids"), sentiment_id, layout),
            **align_span(
                F.col("starts"),
                F.col("ends"),
                F.col("span_start"),
                F.col("span_end"),
                layout,
            ),
            "truncated": F.size("token_ids") > layout.capacity,
        }
    )


def build_trimmed_batches(
    posts: DataFrame,
    vocabulary: str | None = None,
    batch_size: int = BATCH_SIZE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode posts with a known sentiment in batches ordered by ``text_id``, each trimmed to its longest sequence.

    Rows are partitioned by batch before padding, so text and tokens are shuffled instead of padded arrays. ``keep``
    lists extra columns to retain, either from ``posts`` or added by :func:`with_encoded_arrays`.
    """
    batched = with_batch_number(posts.where(HAS_SENTIMENT), ["text_id"], batch_size)
    encoded = with_encoded_arrays(batched, vocabulary, gather_by="batch_no").select(
        "text_id", "batch_no", *ARRAY_COLUMNS, *keep
    )
    trimmed = trim_padding(encoded, "batch_no", ARRAY_COLUMNS)
    return trimmed.select(
        "text_id", "batch_no", "n_tokens", "batch_len", *ARRAY_COLUMNS, *keep
    )


def quarantine_unknown_sentiments(posts: DataFrame, output_dir: str) -> DataFrame:
    """Write posts with an unknown sentiment, which cannot be encoded, to ``quarantine`` and return the valid posts."""
    write_table(
        posts.where(f"({HAS_SENTIMENT}) IS NOT TRUE"), f"{output_dir}/quarantine"
    )
    return posts.where(HAS_SENTIMENT)


def run_array_encoding(
    spark: SparkSession,
    posts_csv: str,
    output_dir: str,
    vocabulary: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Encode CSV files of posts into an ``arrays`` table; posts with an unknown sentiment go to ``quarantine``."""
    posts = checkpoint(
        spread(
            read_csv(
                spark, posts_csv, SCHEMAS["span_texts"], multiline, row_number="text_id"
            )
        )
    )
    encoded = with_encoded_arrays(
        quarantine_unknown_sentiments(posts, output_dir), vocabulary
    )
    return write_table(
        encoded.select("text_id", *ARRAY_COLUMNS, "truncated"), f"{output_dir}/arrays"
    )


def span_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace in each post and find the character offsets of its labelled span."""
    located = with_spans(read_table(spark, data_dir, "span_texts"))
    return located.select(
        "text_id", "clean_text", "clean_selected", "span_start", "span_end"
    )


def span_tokenize(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Lowercase and tokenise each post into byte-level BPE ids, with character offsets for each token."""
    posts = spread(read_table(spark, data_dir, "span_texts"))
    cleaned = posts.select(
        "text_id",
        normalize_whitespace(F.col("text"), prefix_space=True).alias("clean_text"),
    )
    return tokenize_corpus(cleaned, "clean_text", vocabulary).drop("clean_text")


def span_trim_batches(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Build training batches of 32 encoded posts, padded only to the longest sequence in each batch."""
    return build_trimmed_batches(read_table(spark, data_dir, "span_texts"), vocabulary)
