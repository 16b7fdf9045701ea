"""Corpus-wide PII pseudonymization using only built-in Spark functions."""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import column
from featuremill.llm.pii_detection import (
    split_on_entities,
    split_on_names,
    has_personal_data,
    entity_kind_at,
    build_names_pattern,
)
from featuremill.llm.pii_names import NAME_KINDS, extract_names
from featuremill.llm.surrogates import (
    generate_surrogate,
    format_surrogate,
    normalize_mention,
    derive_seed,
)
from featuremill.operators.joins import lookup_join
from featuremill.runtime import checkpoint

# All name kinds share one pool, so a word is the same entity whether used as a given name or a surname.
ENTITY_KEY_COLUMNS = ["pool", "identity"]
ATTEMPTS_PER_RETRY = 4


def _derive_key(secret: str, purpose: str) -> str:
    return hashlib.sha256(f"{purpose}\n{secret}".encode()).hexdigest()


def derive_corpus_secret(docs: DataFrame, text: str = "text") -> str:
    """Derive a secret that can only be reproduced by knowing or guessing every original text.

    The texts' SHA-256 digests are summed in chunks, so the result is independent of row order and partitioning but
    changes if any text does. Null texts are ignored. The secret is weak if the whole corpus consists of only a few
    guessable entities.
    """
    digests = docs.select(F.sha2(column(text), 256).alias("digest"))
    chunks = (
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28, 0)")
        for start in range(1, 61, 15)
    )
    return ":".join(map(str, digests.agg(*map(F.sum, chunks)).first()))


def _with_pool(mentions: DataFrame) -> DataFrame:
    return mentions.withColumn(
        "pool", F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind"))
    )


def resolve_entity_kinds(mentions: DataFrame) -> DataFrame:
    """Return the most frequent ``kind`` per ``pool`` and ``identity``, preferring kinds that imply a gender or role."""
    kind_counts = _with_pool(mentions).groupBy(*ENTITY_KEY_COLUMNS, "kind").count()
    return kind_counts.groupBy(*ENTITY_KEY_COLUMNS).agg(
        F.expr("max(struct(kind != 'given_name', count, kind)).kind AS kind")
    )


def generate_surrogate_candidates(
    entities: DataFrame, secret: str, attempts: range
) -> DataFrame:
    """Return one row per entity and attempt, with ``pool``, ``surrogate`` and a ``bid`` struct (attempt, identity)."""
    kind = F.col("kind")
    identity = F.col("identity")
    attempt = F.col("attempt")
    seed = derive_seed(_derive_key(secret, "surrogates"), kind, identity, attempt)
    seeded = entities.withColumn(
        "attempt", F.explode(F.lit(list(attempts)))
    ).withColumn("seed", seed)
    candidate = generate_surrogate(kind, identity, F.col("seed"), attempt).alias(
        "surrogate"
    )
    return seeded.select(
        "pool", candidate, F.struct("attempt", "identity").alias("bid")
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign each entity a unique ``surrogate`` that does not collide with any original value.

    ``mentions`` must have ``kind`` and ``identity`` columns. Candidates are seeded from the secret. Those that match an
    original value or an assigned surrogate are discarded, and other collisions are resolved by the lowest ``bid``. The
    few entities left unassigned are retried. The result depends only on the mentions and the secret.
    """
    entities = pending = checkpoint(resolve_entity_kinds(mentions))
    assignments: list[DataFrame] = []
    for retry in count():
        attempts = range(
            max(0, 1 + (retry - 1) * ATTEMPTS_PER_RETRY), 1 + retry * ATTEMPTS_PER_RETRY
        )
        candidates = generate_surrogate_candidates(pending, secret, attempts)
        reserved = [
            entities.select(*ENTITY_KEY_COLUMNS),
            *(df.select("pool", "surrogate") for df in assignments),
        ]
        combined = reduce(
            DataFrame.union,
            (df.withColumn("bid", F.lit(None)) for df in reserved),
            candidates,
        )
        resolved = combined.groupBy("pool", "surrogate").agg(
            F.expr("if(every(bid IS NOT NULL), min(bid), NULL) AS bid")
        )
        by_entity = resolved.where("bid IS NOT NULL").groupBy("pool", "bid.identity")
        assignments.append(
            checkpoint(
                by_entity.agg(F.min_by("surrogate", "bid.attempt").alias("surrogate"))
            )
        )
        pending = checkpoint(
            pending.join(assignments[-1], ENTITY_KEY_COLUMNS, "left_anti")
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, assignments)


def _parts(segmented: DataFrame) -> DataFrame:
    exploded = segmented.select(
        "row_id", F.posexplode("parts").alias("place", "part")
    ).where("part != ''")
    return exploded.withColumn("kind", entity_kind_at(F.col("place")))


def _replace_mentions(segmented: DataFrame, secret: str) -> DataFrame:
    """Return the pseudonymized ``text`` and the ``kinds`` of the replaced mentions for each ``row_id``."""
    parts = _parts(segmented)
    mentions = parts.where("kind IS NOT NULL").withColumn(
        "identity", normalize_mention(F.col("kind"), F.col("part"))
    )
    surrogates = assign_surrogates(mentions, secret)
    matched = lookup_join(
        _with_pool(mentions),
        surrogates,
        ENTITY_KEY_COLUMNS,
        spread_by=["row_id", "place"],
    )
    replaced = matched.withColumn(
        "part", format_surrogate(F.col("kind"), F.col("part"), F.col("surrogate"))
    )
    by_row = (
        parts.where("kind IS NULL")
        .union(replaced.select(*parts.columns))
        .groupBy("row_id")
    )
    ordered = by_row.agg(
        F.array_sort(F.collect_list(F.struct("place", "part", "kind"))).alias("parts")
    )
    return ordered.selectExpr(
        "row_id",
        "array_join(parts.part, '') AS text",
        "array_compact(parts.kind) AS kinds",
    )


def replace_personal_data(
    docs: DataFrame, secret: str, text: str = "text", kinds: str | None = None
) -> DataFrame:
    """Replace PII throughout each row's ``text`` with surrogates of the same type.

    Detects email addresses, secrets and private keys, phone, card, social security and bank account numbers, IP,
    MAC and street addresses, and names, including their standalone mentions in the same text. Name detection relies on
    word shape and context, so it misses some names and misclassifies some products or places as people.

    An entity maps to the same surrogate in all documents regardless of formatting. Surrogates are unique per entity
    and never match a value detected in the corpus. If ``kinds`` is given, that column is added or overwritten with the
    kind of each replaced mention. Other columns, null texts and texts without detected PII are unchanged, and only
    rows with PII are shuffled. No key column is required, and duplicate rows, arbitrary column names and empty input
    are supported.

    The query plan contains a value derived from ``secret``, so treat plans and event logs as equally sensitive.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    separator = "\x01" + _derive_key(secret, "separator")[:16] + "\x02"
    names = extract_names(column(text), separator)
    has_pii = F.coalesce(
        has_personal_data(column(text)) | (F.size(names) > 0), F.lit(False)
    )
    passthrough = F.struct(
        *(
            F.lit("").alias(name) if name == text else column(name)
            for name in docs.columns
        )
    )

    split_docs = docs.where(has_pii).select(
        passthrough, split_on_entities(column(text), separator), names
    )
    with_patterns = split_docs.toDF("row", "parts", "names").withColumn(
        "names", build_names_pattern(F.col("names"))
    )
    parts = split_on_names(F.col("parts"), F.col("names"), separator).alias("parts")
    # Checkpoint to keep the generated row IDs stable if later stages are recomputed.
    segmented = checkpoint(
        with_patterns.select(
            F.monotonically_increasing_id().alias("row_id"), "row", parts
        )
    )

    def build_output_columns(
        values: dict[str, Column], mention_kinds: Column
    ) -> list[Column]:
        return [
            value.alias(name)
            for name, value in (
                values | ({kinds: mention_kinds} if kinds else {})
            ).items()
        ]

    new_values = {
        name: F.col("text") if name == text else F.col("row")[name]
        for name in docs.columns
    }
    replaced = (
        segmented.drop("parts")
        .join(_replace_mentions(segmented, secret), "row_id")
        .select(build_output_columns(new_values, F.col("kinds")))
    )
    old_values = {name: column(name) for name in docs.columns}
    return (
        docs.where(~has_pii)
        .select(build_output_columns(old_values, F.array().cast("array<string>")))
        .union(replaced)
    )
