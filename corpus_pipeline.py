"""Corpus preprocessing pipeline: filter, deduplicate, replace PII, then tokenize and pack into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All stages except the last preserve the input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.jaccard import drop_near_duplicates
from featuremill.llm.language import fit_language_network, filter_by_language
from featuremill.llm.packing import tokenize_into_pieces, pack_pieces
from featuremill.llm.pii import replace_personal_data
from featuremill.llm.quality import filter_by_quality
from featuremill.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    resolve_surrogate_secret,
)
from featuremill.runtime import new_scratch_path, spread


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where at least half of the text is in one of the corpus's labeled languages.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes the row from training. If every
    label is null, training is skipped with a warning and all texts containing a letter are kept.
    """
    return filter_by_language(spread(docs), fit_language_network(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, very short, repetitive or symbol-heavy."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on 5-word shingles at Jaccard similarity >= 0.8, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def substitute_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = replace_personal_data(docs, resolve_surrogate_secret(docs))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence of up to 2,048 tokens."""
    pieces_df = tokenize_into_pieces(docs, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", substitute_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, keeping each result in the shared folder."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
