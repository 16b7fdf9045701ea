"""Format conversations for fine-tuning with a loss mask, and parse the formatted output for auditing."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featuremill.functions.expressions import column
from featuremill.llm.batches import null_to_empty
from featuremill.llm.templates import Template
from featuremill.operators.joins import lookup_join
from featuremill.operators.ordering import with_position
from featuremill.runtime import checkpoint

TURNS_PER_PART = 1024
ROWS_PER_BATCH = 1024

SPECIAL_TOKENS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
CHATML_TEMPLATE = """
{%- for message in messages -%}
  {{ turn_start + message.role + '\\n' }}
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.content }}{{ turn_end if learn_turn_end }}{% endgeneration %}
    {{- turn_end if not learn_turn_end }}
  {%- else -%}
    {{ message.content }}{{ turn_end }}
  {%- endif -%}
  {{ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}{{ turn_start + 'assistant\\n' }}{%- endif -%}
"""
CHATML_TURN_PATTERN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def build_chatml_template(
    add_generation_prompt: bool = False, learn_turn_end: bool = False
) -> Template:
    """Build the default ChatML template: a start token, the role, a newline, the text and an end token per turn.

    The loss mask covers assistant messages, including their end tokens if ``learn_turn_end`` is set.
    """
    tokens = {"turn_start": SPECIAL_TOKENS[0], "turn_end": SPECIAL_TOKENS[1]}
    return Template(
        CHATML_TEMPLATE,
        add_generation_prompt=add_generation_prompt,
        learn_turn_end=learn_turn_end,
        **tokens,
    )


class ControlTokenEscaper:
    """Escapes control tokens by inserting a backslash after their first character.

    Tokens that are already escaped get one more backslash, so escaping is reversible.
    """

    def __init__(self, control_tokens: Sequence[str] = SPECIAL_TOKENS):
        first_chars = {token[:1] for token in control_tokens}
        if not control_tokens or any(
            len(t) < 2 or "\\" in t or first_chars & set(t[1:]) for t in control_tokens
        ):
            raise ValueError(
                "control strings need a first character that none has later on, and no backslash"
            )
        pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in control_tokens
        )
        self.openings = re.compile(f"({pattern})")
        self.escaped_openings = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        """Escape every control token in ``text``."""
        return self.openings.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self.escaped_openings.sub(r"\1", text)

    def message(self, role: str, text: str) -> dict[str, str]:
        """Build the escaped message passed to a template. The role is percent-encoded to keep it on one line."""
        return {
            "role": self.escape(role.replace("%", "%25").replace("\n", "%0A")),
            "content": self.escape(text),
        }


def _group_turns_into_parts(
    turns_df: DataFrame, template: Template, turns_per_part: int
) -> DataFrame:
    """Group turns into one row per conversation part.

    Each row holds the part's sorted ``turns``, the index of its ``first`` turn, the conversation's ``total`` turn
    count, and the ``pinned`` turns that the template accesses by index.
    """
    sort_cols = ["is_unnumbered", "turn", "role", "opening", "draw"]
    sorted_turns = F.array_sort(F.collect_list(F.struct(*sort_cols, "text")))
    messages = F.transform(
        sorted_turns,
        lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    counts_df = turns_df.groupBy("conversation").count()
    long_ids_df = checkpoint(
        counts_df.where(F.col("count") > turns_per_part).select("conversation")
    )
    needs_split = template.is_divisible and not long_ids_df.isEmpty()

    unsplit_df = (
        lookup_join(turns_df, long_ids_df, ["conversation"], "left_anti", sort_cols)
        if needs_split
        else turns_df
    )
    grouped_df = unsplit_df.groupBy("conversation").agg(
        messages.alias("turns"), F.count("*").alias("total")
    )
    empty_pinned = (
        "CAST(array() AS array<struct<at: int, role: string, text: string>>) AS pinned"
    )
    parts_df = grouped_df.selectExpr(
        "conversation",
        "0L AS part",
        "1L AS n_parts",
        "0L AS first",
        "total",
        "turns",
        empty_pinned,
    )
    if not needs_split:
        return parts_df
    indexed_df = with_position(
        lookup_join(turns_df, long_ids_df, ["conversation"], "left_semi", sort_cols),
        ["conversation"],
        sort_cols,
    )
    part_groups = indexed_df.groupBy(
        "conversation", F.expr(f"position DIV {turns_per_part} AS part"), "group_size"
    )
    split_df = part_groups.agg(messages.alias("turns")).selectExpr("*", empty_pinned)
    if template.pinned:
        matched_df = indexed_df.withColumn(
            "at", F.explode(F.lit(template.pinned))
        ).where("position IN (at, at + group_size)")
        pinned_df = matched_df.groupBy("conversation").agg(
            F.collect_list(F.struct("at", "role", "text")).alias("pinned")
        )
        split_df = lookup_join(
            split_df.drop("pinned"), pinned_df, ["conversation"], "left", ["part"]
        )
    metadata_exprs = [
        f"ceil(group_size / {turns_per_part})",
        f"part * {turns_per_part}",
        "group_size",
    ]
    return parts_df.union(
        split_df.selectExpr("conversation", "part", *metadata_exprs, "turns", "pinned")
    )


def _render_parts(template: Template, escaper: ControlTokenEscaper) -> Column:
    def render_part(
        turns: list[dict], first: int, total: int, pinned: list[dict] | None
    ) -> tuple[str, list[tuple]]:
        pinned_by_index = {
            turn["at"]: escaper.message(turn["role"], turn["text"])
            for turn in pinned or []
        }
        return template.render(
            [escaper.message(**turn) for turn in turns], first, total, pinned_by_index
        )

    @F.arrow_udf(
        "struct<text: string, loss_spans: array<struct<start: int, end: int>>>"
    )
    def render(parts: pa.Array) -> pa.Array:
        rendered = (render_part(**part.as_py()) for part in parts)
        return pa.array(
            rendered,
            pa.struct({"text": pa.string(), "loss_spans": pa.list_(SPAN_TYPE)}),
        )

    return render(F.struct("turns", "first", "total", "pinned"))


def format_conversations(
    df: DataFrame,
    template: Template | None = None,
    control_tokens: Sequence[str] = SPECIAL_TOKENS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping ``control_tokens`` in roles and texts.

    Returns ``conv_id``, ``part``, ``n_parts``, the formatted ``text`` and its ``loss_spans`` as code point offsets.
    Each conversation produces one row unless it exceeds ``turns_per_part`` turns, in which case it is split into parts
    that are rendered by separate tasks and concatenate to the full text. If the template is not divisible (for
    example, because it slices the messages), each conversation stays in one part and must fit in a task's memory.

    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation. Rows are
    not deduplicated and texts are not truncated. Null turn numbers sort last; ties are broken by role, then by text
    prefix. Other columns are ignored regardless of name, and empty input returns an empty DataFrame.
    """
    text = null_to_empty(column("text"))
    turns_df = df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        null_to_empty(column("role")).alias("role"),
        F.left(text, F.lit(24)).alias("opening"),
        F.xxhash64(text).alias("draw"),
        text.alias("text"),
    )
    template = template or build_chatml_template()
    rendered = _render_parts(template, ControlTokenEscaper(control_tokens))
    parts_df = _group_turns_into_parts(turns_df, template, turns_per_part).withColumn(
        "rendered", rendered
    )
    return parts_df.select("conversation.conv_id", "part", "n_parts", "rendered.*")


def parse_turns(text: str, escaper: ControlTokenEscaper) -> Iterator[tuple[str, str]]:
    """Parse text rendered with :func:`build_chatml_template` back into the original (role, text) pairs."""
    return (
        (unquote(escaper.unescape(role)), escaper.unescape(content))
        for role, content in CHATML_TURN_PATTERN.findall(text)
    )


def _digest_conversation(
    parts: Iterable[dict], escaper: ControlTokenEscaper
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"], escaper):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations in the default ChatML format and return counts and checksums per ``conv_id``.

    ``turns_sha256`` hashes the role and text of each of the ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashes must be computed
    sequentially, so the parts of a split conversation are streamed through one task in order, one batch at a time.
    Single-part conversations are not shuffled.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    escaper = ControlTokenEscaper()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (
                (key, *_digest_conversation(parts, escaper))
                for key, parts in conversations
            ),
            ROWS_PER_BATCH,
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    split_df = (
        formatted_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.where("n_parts = 1")
        .mapInArrow(compute_digests, schema)
        .union(split_df.mapInArrow(compute_digests, schema))
    )
