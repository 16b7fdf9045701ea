"""Repair conversation structure so that an optional system turn is followed by user-assistant pairs.

Turns are encoded as signatures of roles and faults, and only the table's distinct signatures are solved, using an
automaton that shares their suffixes. Long conversations are split into pieces, which separate tasks solve for every
pair of entry and exit states; dynamic programming over those few route costs then finds the exact optimum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featuremill.llm.batches import null_to_empty
from featuremill.llm.repair_automaton import (
    FINISHED,
    START,
    STATES,
    UNUSABLE_SYMBOL,
    SuffixAutomaton,
    chain_routes,
)
from featuremill.operators.joins import lookup_join
from featuremill.operators.ordering import with_position
from featuremill.runtime import checkpoint, checkpoint_as_table

TURNS_PER_PIECE = 1024
ROWS_PER_BATCH = 256
PREFIX_CHARS = 64

# Number of SHA-256 hex digits used to identify a text within one conversation.
DIGEST_DIGITS = 32

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
FAULTS = ["blank", "duplicate", "truncated"]
CONTENT_KEY_COLUMNS = ["conversation", "role", "digest"]
PIECE_KEY_COLUMNS = ["conversation", "piece"]
SOLUTION_SCHEMA = (
    "is_last boolean, backwards string, "
    "routes array<struct<audit: string, roles: string, source: int, target: int, cost: bigint>>"
)


class RepairResult(NamedTuple):
    """A per-conversation report of faults and edits, and the repaired turns.

    ``report`` has, per ``conv_id``, counts of missing turn numbers (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` turns and ``illegal`` adjacent role pairs, plus the edit ``cost`` and edit codes (``audit``).
    ``turns`` has ``conv_id``, a zero-based ``turn``, ``role`` and ``text``.
    """

    report: DataFrame
    turns: DataFrame


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _select_turn_contents(rows: DataFrame) -> DataFrame:
    text = null_to_empty(F.col("text"))
    digest = F.unhex(F.substring(F.sha2(text, 256), 1, DIGEST_DIGITS))
    columns = [
        F.struct("conv_id"),
        null_to_empty(F.col("role")),
        digest,
        F.col("turn").cast("bigint"),
        text,
    ]
    return rows.select(*columns).toDF(*CONTENT_KEY_COLUMNS, "turn", "text")


def _detect_faults(contents: DataFrame) -> DataFrame:
    """Return each turn with its ``position`` and first matching ``fault``, dropping the text."""
    annotated = contents.withColumns(
        {
            "is_numbered": F.isnotnull("turn"),
            "number": F.coalesce("turn", F.lit(0)),
            "opening": F.left("text", F.lit(PREFIX_CHARS)),
            "ending": F.right(F.rtrim("text", F.lit(WHITESPACE_CHARS)), F.lit(1)),
            "hash": F.xxhash64("digest"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    sort_keys = ["is_numbered", "number", "role", "opening", "hash", "serial"]
    ordered = with_position(
        checkpoint_as_table(annotated.drop("text")), ["conversation"], sort_keys
    )
    numbered = checkpoint_as_table(
        ordered.select(*CONTENT_KEY_COLUMNS, "turn", "ending", "position", "group_size")
    )
    occurrences = numbered.groupBy(*CONTENT_KEY_COLUMNS).agg(
        F.min("position").alias("first_said"), F.count("*").alias("times")
    )
    joined = lookup_join(
        numbered,
        occurrences.where("times > 1").drop("times"),
        CONTENT_KEY_COLUMNS,
        "left",
        spread_by=["position"],
    )
    fault = F.expr(
        "CASE WHEN ending = '' THEN 'blank' WHEN position > first_said THEN 'duplicate' "
        "WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"
    )
    return checkpoint_as_table(
        joined.select(
            *CONTENT_KEY_COLUMNS, "turn", fault.alias("fault"), "position", "group_size"
        )
    )


def _concat_in_order(order_by: str, value: Column) -> Column:
    return F.array_join(
        F.array_sort(F.collect_list(F.struct(order_by, value.alias("letters"))))[
            "letters"
        ],
        "",
    )


def _build_piece_signatures(turns: DataFrame, piece_size: int) -> DataFrame:
    """Return the role ``initials`` and reversed signature for each piece of ``piece_size`` turns."""
    initial = F.expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')")
    symbol = F.when(F.isnull("fault"), initial).when(
        F.col("fault") == "truncated", F.upper(initial)
    )
    piece_exprs = [
        f"position DIV {piece_size} AS piece",
        f"position DIV {piece_size} = (group_size - 1) DIV {piece_size} AS is_last",
    ]
    return turns.groupBy("conversation", *map(F.expr, piece_exprs)).agg(
        _concat_in_order("position", initial).alias("initials"),
        F.reverse(
            _concat_in_order("position", symbol.otherwise(UNUSABLE_SYMBOL))
        ).alias("backwards"),
    )


def _solve_signatures(signatures: DataFrame) -> DataFrame:
    """Compute each signature's ``routes``, sorted by audit. Each task builds the automaton for one suffix range."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SOLUTION_SCHEMA))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        automata = {
            True: [SuffixAutomaton(FINISHED)],
            False: list(map(SuffixAutomaton, STATES)),
        }
        for is_last, reversed_signature in map(dict.values, _iter_records(batches)):
            yield is_last, reversed_signature, sorted(
                route
                for automaton in automata[is_last]
                for route in automaton.routes(reversed_signature)
            )

    sorted_signatures = signatures.repartitionByRange(
        *signatures.columns
    ).sortWithinPartitions(*signatures.columns)
    return sorted_signatures.mapInArrow(
        lambda batches: _to_record_batches(solve_partition(batches), arrow_schema),
        SOLUTION_SCHEMA,
    )


def _select_piece_routes(piece_routes: DataFrame) -> DataFrame:
    """Select the optimal ``route_no`` for each piece of a multi-piece conversation."""
    schema = StructType(
        [
            piece_routes.schema["conversation"],
            *StructType.fromDDL("piece bigint, route_no int"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def select_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, pieces in groupby(
            _iter_records(batches), itemgetter("conversation")
        ):
            route_indices = chain_routes(piece["figures"] for piece in pieces)
            yield from ((conversation, *choice) for choice in enumerate(route_indices))

    route_costs = piece_routes.selectExpr(
        *PIECE_KEY_COLUMNS,
        "transform(routes, way -> array(way.source, way.target, way.cost)) AS figures",
    )
    reversed_pieces = route_costs.repartition("conversation").sortWithinPartitions(
        "conversation", F.desc("piece")
    )
    return reversed_pieces.mapInArrow(
        lambda batches: _to_record_batches(select_routes(batches), arrow_schema), schema
    )


def _with_best_edits(pieces: DataFrame) -> DataFrame:
    """Add each piece's ``audit``, ``roles`` and ``cost`` from its conversation's optimal edit sequence."""
    signature_columns = ["is_last", "backwards"]
    piece_routes = lookup_join(
        pieces,
        _solve_signatures(pieces.select(*signature_columns).distinct()),
        signature_columns,
        spread_by=PIECE_KEY_COLUMNS,
    )
    selected = lookup_join(
        piece_routes,
        _select_piece_routes(piece_routes.where("piece > 0 OR NOT is_last")),
        PIECE_KEY_COLUMNS,
        "left",
    )
    route = F.expr(
        f"coalesce(routes[route_no], filter(routes, way -> way.source = {START})[0])"
    )
    return selected.withColumn("route", route).select(
        *PIECE_KEY_COLUMNS, "initials", "route.audit", "route.roles", "route.cost"
    )


def _build_report(turns: DataFrame, pieces: DataFrame) -> DataFrame:
    gap_count_sql = (
        "try_add(try_subtract(max(turn), min(turn)), 1 - count(DISTINCT turn))"
    )
    fault_counts = turns.groupBy("conversation").agg(
        F.expr(f"if(max(turn) IS NULL, 0, {gap_count_sql}) AS gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS),
    )
    initials = _concat_in_order("piece", F.col("initials"))
    legal_pair_count = F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    edits = pieces.groupBy("conversation").agg(
        (F.length(initials) - 1 - legal_pair_count).cast("bigint").alias("illegal"),
        F.sum("cost").alias("cost"),
        _concat_in_order("piece", F.col("audit")).alias("audit"),
    )
    report = fault_counts.join(edits, "conversation")
    return report.select(
        "conversation.conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"
    )


def _apply_edits(
    contents: DataFrame, turns: DataFrame, pieces: DataFrame, piece_size: int
) -> DataFrame:
    output_count = F.expr("length(replace(audit, 'D'))")
    with_offsets = pieces.withColumn(
        "first",
        F.sum(output_count).over(Window.partitionBy("conversation").orderBy("piece"))
        - output_count,
    )
    edits = with_offsets.selectExpr(
        "*", "explode(sequence(1, length(audit))) AS step"
    ).selectExpr(
        "conversation",
        "substr(audit, step, 1) AS edit",
        "first + length(replace(left(audit, step - 1), 'D')) AS turn",
        f"piece * {piece_size} + length(replace(left(audit, step - 1), 'I')) AS position",
        "if(substr(roles, step, 1) = 'u', 'user', 'assistant') AS due",
    )
    inserted = edits.where("edit = 'I'").selectExpr(
        "conversation.conv_id", "turn", "due AS role", "'' AS text"
    )
    retained = edits.where("edit IN ('K', 'R')").join(
        turns.select(*CONTENT_KEY_COLUMNS, "position"), ["conversation", "position"]
    )
    with_text = retained.join(
        contents.drop("turn").dropDuplicates(CONTENT_KEY_COLUMNS).hint("merge"),
        CONTENT_KEY_COLUMNS,
    )
    return inserted.union(
        with_text.selectExpr(
            "conversation.conv_id", "turn", "if(edit = 'K', role, due)", "text"
        )
    )


def repair_conversations(
    rows: DataFrame, turns_per_piece: int = TURNS_PER_PIECE
) -> RepairResult:
    """Edit rows of ``conv_id``, ``turn``, ``role`` and ``text`` so that their role initials match ``(s?(ua)+)?``.

    Only a turn's first matching fault counts: blank, duplicate (repeats an earlier role and text) or truncated (does
    not end in ``.``, ``!`` or ``?``). Keeping a turn costs 0, relabelling it with the expected role or inserting an
    empty turn costs 3, and deleting it costs 4. Blank and duplicate turns are always deleted, and retaining a truncated
    turn costs an extra 3. Ties between minimum-cost edit sequences are broken lexicographically by edit code.
    ``turns_per_piece`` controls how the work is split and never affects the result.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort first; ties are broken by role, text prefix and text hash. Repeated rows count as duplicates. Texts are
    compared in full regardless of length. ``gaps`` is null on 64-bit overflow. Other columns are ignored regardless of
    name, and empty input produces empty output.
    """
    contents = _select_turn_contents(rows)
    turns = _detect_faults(contents)
    pieces = checkpoint(
        _with_best_edits(checkpoint(_build_piece_signatures(turns, turns_per_piece)))
    )
    return RepairResult(
        _build_report(turns, pieces),
        _apply_edits(contents, turns, pieces, turns_per_piece),
    )


def digest_turns(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each ``conv_id``'s turns, formatted as ``role:text`` and joined by newlines.

    The digest must be computed sequentially, so each conversation streams through one task in order, batch by batch.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("sha256 string")])
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conv_turns in groupby(
            _iter_records(batches), itemgetter("conv_id")
        ):
            digest = hashlib.sha256(next(conv_turns)["line"])
            for turn in conv_turns:
                digest.update(b"\n" + turn["line"])
            yield conv_id, digest.hexdigest()

    lines = turns.selectExpr(
        "conv_id", "turn", "binary(concat(role, ':', text)) AS line"
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_lines.mapInArrow(
        lambda batches: _to_record_batches(compute_digests(batches), arrow_schema),
        schema,
    )


def audit_repair(repair: RepairResult, expected: DataFrame) -> DataFrame:
    """Return the report with ``repaired_sha256`` from :func:`digest_turns` for every ``conv_id`` in ``expected``.

    A conversation with no rows gets zero counts, an empty audit and the digest of the empty string.
    """
    audited = expected.select("conv_id").distinct()
    for table in (repair.report, digest_turns(repair.turns)):
        right = table.withColumnRenamed("conv_id", "other")
        audited = audited.join(right, F.expr("conv_id <=> other"), "left").drop("other")
    return audited.selectExpr(
        "conv_id",
        *(
            f"if(audit IS NULL, 0, {name}) AS {name}"
            for name in ["gaps", *FAULTS, "illegal", "cost"]
        ),
        "coalesce(audit, '') AS audit",
        "coalesce(sha256, sha2('', 256)) AS repaired_sha256",
    )
