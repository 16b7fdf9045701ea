"""Tests for conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import count, pairwise, product

import pytest
from pyspark.sql import functions as F

from featuremill.llm.repair import audit_repair, repair_conversations
from featuremill.llm.repair_automaton import FINISHED, START, SuffixAutomaton
from featuremill.sources.tables import create_local_dataframe
from tests.support import stored

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPEAKERS = ["user", "assistant"]
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def table(spark, rows):
    return create_local_dataframe(
        spark,
        [dict(zip(["conv_id", "turn", "role", "text"], row)) for row in rows],
        SCHEMA,
    )


def classify_turn_faults(turns):
    def classify_turn(index, role, text):
        if not text.strip(WHITESPACE_CHARS):
            return "blank"
        if (role, text) in turns[:index]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE_CHARS)[-1] in ".!?" else "truncated"

    return [classify_turn(index, *turn) for index, turn in enumerate(turns)]


def brute_force_min_edits(turns):
    """Return the cost, edit script and turns of the cheapest repair with at most two consecutive insertions."""
    faults = classify_turn_faults(turns)

    def enumerate_repairs(index, cost, edit_script, repaired_turns):
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if not re.fullmatch("s?(ua)*u?", role_initials) or cost > max_cost:
            return
        if not edit_script.endswith("II"):
            for role in SPEAKERS:
                yield from enumerate_repairs(
                    index, cost + 3, edit_script + "I", [*repaired_turns, (role, "")]
                )
        if index == len(turns):
            if re.fullmatch("(s?(ua)+)?", role_initials):
                yield cost, edit_script, repaired_turns
            return
        yield from enumerate_repairs(
            index + 1, cost + 4, edit_script + "D", repaired_turns
        )
        if faults[index] in (None, "truncated"):
            cost += 3 * (faults[index] == "truncated")
            yield from enumerate_repairs(
                index + 1, cost, edit_script + "K", [*repaired_turns, turns[index]]
            )
            for role in SPEAKERS:
                yield from enumerate_repairs(
                    index + 1,
                    cost + 3,
                    edit_script + "R",
                    [*repaired_turns, (role, turns[index][1])],
                )

    for max_cost in count(step=3):
        if candidates := list(enumerate_repairs(0, 0, "", [])):
            return min(candidates)


def expected_audit(rows):
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {row[1] for row in sorted_rows if row[0]}
    cost, edit_script, repaired_turns = brute_force_min_edits(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(classify_turn_faults(turns).count, ["blank", "duplicate", "truncated"]),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        ),
        cost,
        edit_script,
        sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
    )


def collect_audits(df, **options):
    return {
        row[0]: tuple(row[1:])
        for row in audit_repair(repair_conversations(df, **options), df).collect()
    }


@pytest.mark.parametrize("turns_per_piece", [1024, 2])
def test_edge_case_conversations_match_brute_force(spark, turns_per_piece):
    rng = random.Random(0)
    roles = [*SPEAKERS * 4, "system", "system", "tool", "agent", "User", "", None]
    texts = [
        "Yes.",
        "Why?",
        "No! \n",
        "Привет.",
        "and then",
        "so.\xa0",
        " \t\x0b",
        "",
        None,
        "word " * 50_000 + ".",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(120)]
        for _ in range(rng.randint(1, 6))
    ]
    rows += rows[:3]
    df = table(spark, rows).withColumns(
        dict.fromkeys(["position", "conversation", "digest", "fault"], F.lit(7))
    )
    expected = {
        conv_id: expected_audit([row for row in rows if row[0] == conv_id])
        for conv_id in {row[0] for row in rows}
    }
    assert (
        collect_audits(df.repartition(5), turns_per_piece=turns_per_piece) == expected
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be kind."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "Well?"),
    ]
    repair = repair_conversations(
        table(spark, [(1, 2 * index, *turn) for index, turn in enumerate(turns)]),
        turns_per_piece=3,
    )
    assert tuple(repair.report.first()) == (1, 4, 0, 1, 0, 3, 10, "KKDIKR")
    expected_turns = [
        turns[0],
        turns[1],
        ("assistant", ""),
        turns[3],
        ("assistant", "Well?"),
    ]
    assert sorted(map(tuple, repair.turns.collect())) == [
        (1, index, *turn) for index, turn in enumerate(expected_turns)
    ]


def test_automaton_matches_brute_force_and_reuses_shared_suffixes():
    role_by_symbol = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "o": "tool",
        "U": "user",
        "-": "user",
    }
    signatures = [
        "".join(symbols)
        for length in range(1, 5)
        for symbols in product(role_by_symbol, repeat=length)
    ]
    automaton = SuffixAutomaton(FINISHED)
    for reversed_signature in sorted(signature[::-1] for signature in signatures):
        route = automaton.routes(reversed_signature)[START]
        texts = [
            "" if symbol == "-" else f"{index}{'.' * symbol.islower()}"
            for index, symbol in enumerate(reversed_signature)
        ]
        assert (route.cost, route.audit) == brute_force_min_edits(
            list(zip(map(role_by_symbol.get, reversed_signature), texts))[::-1]
        )[:2]
    assert automaton.n_nodes == 1 + len(signatures)


def test_repair_of_skewed_conversations_is_independent_of_piece_size(spark):
    turns_df = spark.range(6000).selectExpr(
        "if(id < 5000, -1, id DIV 5) AS conv_id",
        "if(id < 1000, 0, id) AS turn",
        "if(id < 1000 OR id % 2 = 0 OR hash(id) % 9 = 0, 'user', 'assistant') AS role",
        "if(id < 1000, 'Same.', concat(hash(id) % 9000, if(hash(id, 1) % 7 = 0, '', '.'))) AS text",
    )
    unsplit_audits = collect_audits(turns_df, turns_per_piece=6000)
    assert collect_audits(turns_df, turns_per_piece=37) == unsplit_audits
    assert (
        len(unsplit_audits[-1][6].replace("I", "")) == 5000
        and unsplit_audits[-1][2] > 999
    )


def test_empty_input_produces_empty_repair_and_default_audit(spark):
    repair = repair_conversations(table(spark, []))
    assert repair.report.isEmpty() and repair.turns.isEmpty()
    audit_df = audit_repair(repair, table(spark, [(4, 0, "user", "Lost.")]))
    assert list(map(tuple, audit_df.collect())) == [
        (4, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    ]


def test_shared_conversations_have_alternating_roles_after_repair(spark, shared_dir):
    repair = repair_conversations(
        spark.read.parquet(f"{shared_dir}/conversations.parquet")
    )
    turns = repair.turns.toPandas().sort_values(["conv_id", "turn"])
    assert (
        repair.report.count() == stored(shared_dir, "conversations").conv_id.nunique()
    )
    assert turns.role.str[0].groupby(turns.conv_id).sum().str.fullmatch("s?(ua)+").all()
    assert list(turns.turn) == list(turns.groupby("conv_id").cumcount())
