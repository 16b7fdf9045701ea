"""Tests for the template compiler and conversation formatting round trips. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from featuremill.llm.chat import (
    SPECIAL_TOKENS,
    ControlTokenEscaper,
    audit_conversations,
    format_conversations,
    build_chatml_template,
    parse_turns,
)
from featuremill.llm.templates import Template, TemplateError
from tests.llm.texts import generate_text, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": role, "content": text}
    for role, text in [("system", " s "), ("user", "u"), ("assistant", "é😀")]
]

adversarial_text = strategies.lists(
    strategies.sampled_from([*SPECIAL_TOKENS, *"<\\|\n%a", "|im_end|>", "%0A"])
).map("".join)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 'a' + messages[0]['content'] | trim | upper + \"}}\" }}", "aS}}"),
        (
            "{% for m in messages[1:] %}{{ loop.index ~ m.role[0] }}{{ ',' if not loop.last }}{% endfor %}",
            "1u,2a",
        ),
        (
            "{% if messages | length % 2 == 0 %}a{% elif messages[-2].role in ['user'] %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set end = end ~ '!' %} {#- note -#} {{ end }} \n {{- missing.key | default(1 - 3) }}",
            "</s>!-2",
        ),
        ("{{ 'x' not in 'abc' and (none or end) }}", "</s>"),
        ("{{ messages.__class__ }}{{ ''.join }}{{ messages[0].items }}", ""),
    ],
)
def test_renders_supported_syntax(source, expected):
    assert Template(source, end="</s>").render(MESSAGES)[0] == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('f') }}",
        "{{ 'a'.upper() }}",
        "{{ 'a' * 9 }}",
        "{{ x | eval }}",
        "{% import os %}",
        "{% if x %}",
        "{{",
    ],
)
def test_unsafe_or_malformed_templates_fail_to_compile(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_folds_constants_and_defers_exceptions_to_render_time():
    source = "a{% if flag %}{{ start + 'c' | upper }}{% else %}{{ x }}{% endif %}d"
    (folded_node,) = Template(source, flag=True, start="b").tree.children
    assert folded_node.children[0].value == "abCd"
    validating_template = Template(
        "{% if messages[0].role != 'user' %}{{ raise_exception('user first') }}{% endif %}"
    )
    with pytest.raises(TemplateError, match="user first"):
        validating_template.render(MESSAGES)
    with pytest.raises(TemplateError, match="at once"):
        validating_template.render(MESSAGES[1:], start=1, total=3)


def test_rendered_chunks_form_full_output():
    source = "{% set s = '|' %}<{% for m in messages %}{{ loop.index0 }}{{ s if not loop.last }}{% endfor %}>"
    template = Template(source)
    assert [
        template.render([message], index, 3)[0]
        for index, message in enumerate(MESSAGES)
    ] == ["<0|", "1|", "2>"]


def test_generation_markers():
    text, spans = build_chatml_template(
        add_generation_prompt=True, learn_turn_end=True
    ).render(MESSAGES[1:])
    assert (
        text
        == "<|im_start|>user\nu<|im_end|>\n<|im_start|>assistant\né😀<|im_end|>\n<|im_start|>assistant\n"
    )
    assert [text[start:end] for start, end in spans] == ["é😀<|im_end|>"]


@given(
    strategies.lists(strategies.tuples(adversarial_text, adversarial_text), max_size=3)
)
def test_escaping_prevents_control_token_injection(turns):
    escaper = ControlTokenEscaper()
    text, _ = build_chatml_template().render([escaper.message(*turn) for turn in turns])
    assert [text.count(token) for token in SPECIAL_TOKENS] == [
        len(turns),
        len(turns),
        0,
    ]
    assert list(parse_turns(text, escaper)) == turns


@pytest.mark.parametrize("turns_per_part", [7, 5000])
def test_formatted_conversations_round_trip(spark, turns_per_part):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(3000)
        ],
        2: [
            (-1, None, None),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (None, "user", ""),
        ],
        3: [(0, "assistant", generate_text(0, 200_000) + SPECIAL_TOKENS[1])],
        None: [(0, "user", "no id"), (1, "assistant", None)],
    }
    turns_df = table(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
        SCHEMA,
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "turns", "position"], F.lit("x"))
    )
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    assert formatted_df.count() == 3 + -(-3000 // turns_per_part)

    def expected_audit(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        formatted_length = (
            len(transcript)
            + len(turns) * len(SPECIAL_TOKENS[0] + SPECIAL_TOKENS[1])
            + transcript.count(SPECIAL_TOKENS[1])
        )
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
            formatted_length,
        )

    audit_rows = audit_conversations(formatted_df).collect()
    assert len(audit_rows) == 4 and all(
        row[1:] == expected_audit(conversations[row.conv_id]) for row in audit_rows
    )


@pytest.mark.parametrize(("looped", "parts"), [("messages", 3), ("messages[1:]", 1)])
def test_templates_with_cross_turn_references_render_long_conversations(
    spark, looped, parts
):
    body = "{{ m.content }}{{ '!' if m.role == messages[-1].role }}{{ messages[5000].role }}"
    source = f"{{{{ messages[0].content }}}}{{% for m in {looped} %}}{body}{{% endfor %}}{{{{ messages | length }}}}"
    turns = [(1, turn, "abc"[turn % 3], f"<{turn}>") for turn in range(3000)]
    formatted_rows = (
        format_conversations(table(spark, turns, SCHEMA), Template(source))
        .orderBy("part")
        .collect()
    )
    expected_text, _ = Template(source).render(
        [{"role": role, "content": text} for *_, role, text in turns]
    )
    assert (
        len(formatted_rows) == parts
        and "".join(row.text for row in formatted_rows) == expected_text
    )


@pytest.mark.parametrize(
    "source",
    [
        "{% set s = 'abcdefgh' %}" + "{% set s = s | join(s) %}" * 3,
        "{% set s = 'a' %}" + "{% set s = s ~ s %}" * 60,
        "{% set s = 'a' %}" + "{% set s = [s, s] %}" * 60 + "{{ s }}",
        "{{ " + "'abcdefgh' | join(" * 20 + "'x'" + ")" * 20 + " }}",
        f"{{% for a in '{'x' * 100}' %}}" * 6 + "{% endfor %}" * 6,
    ],
    ids=["joins", "doubling", "nesting", "folding", "loops"],
)
def test_work_limit_prevents_resource_exhaustion(source):
    with pytest.raises(TemplateError, match="more work"):
        Template(source).render(MESSAGES)


def test_empty_table(spark):
    assert (
        audit_conversations(format_conversations(table(spark, [], SCHEMA))).collect()
        == []
    )
