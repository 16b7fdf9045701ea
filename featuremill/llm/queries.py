"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.expressions import literal
from featuremill.llm.batches import null_to_empty
from featuremill.llm.bpe import BytePairEncoding
from featuremill.llm.html_text import extract_main_text
from featuremill.llm.jaccard import similarity_groups
from featuremill.llm.language import fit_language_network
from featuremill.llm.packing import tokenize_into_pieces, pack_pieces
from featuremill.llm.pii import derive_corpus_secret, replace_personal_data
from featuremill.llm.quality import assess_quality
from featuremill.llm.sharding import assign_shards
from featuremill.llm.token_counts import total_tokens, with_prefix_counts
from featuremill.llm.vector_search import nearest_by_inner_product
from featuremill.llm.whitening import (
    scaled_squared_deviation,
    fit_whitening,
    is_finite_vector,
    to_fixed_point,
)
from featuremill.runtime import checkpoint, spread

log = logging.getLogger("featuremill")

TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
GRID_STEPS = 256
WHITENED_COMPONENTS = 4

SECRET_CONFIG_KEY = "spark.featuremill.surrogates.secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given ``columns`` (all by default) from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or ["*"])


def resolve_surrogate_secret(docs: DataFrame) -> str:
    """Return the session's ``SECRET_CONFIG_KEY`` value, or log a warning and derive a secret from the corpus."""
    if secret := docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning(
        "%s is not set, so surrogates are keyed by the texts and change with any of them",
        SECRET_CONFIG_KEY,
    )
    return derive_corpus_secret(docs)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents", "doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a third of the documents from training."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    network = fit_language_network(
        read_corpus_table(spark, data_dir, "documents").where(~is_held_out)
    )
    prediction = network.predict(F.col("text"))
    return _read_document_texts(spark, data_dir).select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 4,096 tokens."""
    counts = with_prefix_counts(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        total_tokens(F.col("prefix_tokens")).cast("bigint").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    return similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbors by inner product of each vector whose ID is divisible by 20, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    neighbors = nearest_by_inner_product(
        vectors.where("vec_id % 20 = 0"), vectors, k=20
    )
    return neighbors.withColumnRenamed("neighbor_id", "vec_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = spread(
        read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    texts = pages.select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded bytes."""
    encoded = _read_document_texts(spark, data_dir).select(
        "doc_id", BytePairEncoding(spark).round_trip(F.col("text")).alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, and report the kinds and number of replacements."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    replaced = replace_personal_data(
        docs, resolve_surrogate_secret(docs), kinds="kinds"
    )
    return replaced.withColumn("n_replaced", F.size("kinds").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    metrics = assess_quality(F.col("text"))
    return _read_document_texts(spark, data_dir).select(
        "doc_id", *(value.alias(name) for name, value in metrics.items())
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens, returning their positions and token ID checksums."""
    pieces = tokenize_into_pieces(
        _read_document_texts(spark, data_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum and position in 40 shards whose row counts differ by at most one."""
    text = null_to_empty(F.col("text")).cast("binary")
    size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = read_corpus_table(spark, data_dir, "documents")
    metadata = docs.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    assigned = assign_shards(metadata, "doc_id", SHARDS)
    return assigned.selectExpr(
        *metadata.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each finite vector onto the first four whitened components.

    Vectors are quantized to steps of 1/256, and the whitening is fitted on the distinct quantized vectors.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite_vector(F.col("embedding"))
    )
    quantized = vectors.select(
        "vec_id", to_fixed_point(F.col("embedding"), GRID_STEPS).alias("point")
    )
    point = F.col("point")
    distinct_points = checkpoint(quantized.select(point).distinct())
    whitening = fit_whitening(distinct_points, point).leading(WHITENED_COMPONENTS)
    with_deviation = quantized.withColumn(
        "deviation", scaled_squared_deviation(distinct_points, point, whitening)
    )
    return with_deviation.select(
        "*", F.posexplode(whitening.transform(point)).alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.n_vectors).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        literal(whitening.explained.tolist(), "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(whitening.identity_error(distinct_points, point)).alias("identity_error"),
    )
