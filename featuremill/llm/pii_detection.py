"""Structured PII detection using a single regular expression and built-in Spark functions.

Each text is split into parts that concatenate back to the original. The parts cycle through ``SLOTS`` in a fixed
order, so a part's index determines its kind. Slots that a match does not use are left empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuremill.llm.pii_names import CAPITALISED_WORD, NAME_KINDS

NUMBER_KINDS = ("phone", "card", "ssn", "iban")

# The "text" slot holds plain text, which is left unchanged.
SLOTS = (
    "text",
    "email",
    "secret",
    *NUMBER_KINDS,
    "ipv4",
    "device",
    "address",
    *NAME_KINDS,
)

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"\p{XDigit}{1,4}+"
END_BOUNDARY = r"(?![A-Za-z\d])"
SECRET_LABEL = r"""(?i:(?:api|access|secret)[_-]?key|secret|token|passw(?:or)?d)["']?\s{0,3}[:=]\s{0,3}"""
KEY_PREFIX = (
    r"A[KS]IA|AIza|gh[oprsu]_|github_pat_|[ps]k_(?:live|test)_|sk-|xox[abp]-|Bearer "
)
COUNTRY_CODE = r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
COMPRESSED_HEXTETS = rf"(?::{HEXTET}){{0,6}}:(?=:[a-f:]{{0,9}}\d)(?::{HEXTET}){{1,6}}"
STREET = r"Street|St\.|Avenue|Ave\.|Road|Rd\.|Lane|Boulevard|Drive"
TIMESTAMP = r"(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"

# Context keywords that identify otherwise ambiguous numbers.
CARD_LABEL = r"(?i:card|carte|karte|tarjeta)[^\d\n]{1,16}+"
PHONE_LABEL = r"(?i:call|cell|dial|fax|mobile|phone|t[eé]l(?:efon|[eé]phone|éfono)?)(?![a-z])[^\d\n+(]{1,16}+"

# Each detection rule maps slots to consecutive subpatterns. At any position, the first matching rule takes precedence.
RULES: list[dict[str, str]] = [
    {
        "email": r"[\p{L}\d][\p{L}\d._%+-]{0,127}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
    },
    {
        "text": SECRET_LABEL + "[\"']",
        "secret": r"""(?=[^\s"']{0,64}\w)[^\s"']{6,}+(?=["'])""",
    },
    {"text": SECRET_LABEL, "secret": r"""(?=[^\s"',;]{0,64}\d)[^\s"',;]{6,}+"""},
    {"text": KEY_PREFIX, "secret": r"\w[\w-]{15,}+"},
    {
        "text": r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----",
        "secret": r"[A-Za-z\d+/=\s]{32,}+(?=-----END)",
    },
    {"text": "eyJ", "secret": r"[\w-]{8,2048}+\.[\w-]{8,}+\.[\w-]++"},
    {"secret": r"(?=[a-fA-F]{0,31}+\d)\p{XDigit}{32,128}+" + END_BOUNDARY},
    {
        "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}+){1,6}"
        + END_BOUNDARY
    },
    {"card": rf"(?=\d)(?!{TIMESTAMP})(?:\d{{16}}|3[47]\d{{13}})" + END_BOUNDARY},
    {"card": r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})" + END_BOUNDARY},
    {"text": CARD_LABEL, "card": r"\d{13,19}+" + END_BOUNDARY},
    {"ssn": r"\d{3}-\d\d-\d{4}" + END_BOUNDARY},
    {"ipv4": rf"(?=\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"},
    {
        "text": r"(?:\+?1[ .-]?)?",
        "phone": r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + END_BOUNDARY,
    },
    {
        "text": COUNTRY_CODE,
        "phone": r"(?=(?:[ .()-]{0,2}\d){7})\(?\d++(?:[ .()-]{1,2}\d{2,8}+(?!\d)){0,5}",
    },
    {"phone": r"(?:0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4})" + END_BOUNDARY},
    {"text": PHONE_LABEL, "phone": r"[2-9]\d\d-\d{4}" + END_BOUNDARY},
    {
        "device": rf"{HEXTET}(?:(?::{HEXTET}){{5,7}}|{COMPRESSED_HEXTETS})"
        + END_BOUNDARY
    },
    {"address": rf"\d{{1,5}}+(?: {CAPITALISED_WORD}){{1,3}}(?= (?:{STREET}))"},
]


def _pattern(rules: Sequence[Mapping[str, str]]) -> str:
    return (
        "(?:"
        + "|".join(
            "".join(f"({subpattern})" for subpattern in rule.values()) for rule in rules
        )
        + ")"
    )


def _split_on_matches(
    text: Column, pattern: Column, rules: Sequence[Mapping[str, str]], separator: str
) -> Column:
    """Rewrite each match as delimited slots holding its capture groups, then split on the separator."""
    group_slots = [slot for rule in rules for slot in rule]
    group_refs = [
        "".join(
            f"${index}"
            for index, group_slot in enumerate(group_slots, 1)
            if group_slot == slot
        )
        for slot in SLOTS
    ]
    return F.split(
        F.regexp_replace(text, pattern, F.lit(separator.join([*group_refs, ""]))),
        separator,
    )


PII_PATTERN = r"(?<![A-Za-z0-9])" + _pattern(RULES)


def has_personal_data(text: Column) -> Column:
    """Return whether any rule matches anywhere in the text, or false for null."""
    return F.coalesce(text.rlike(PII_PATTERN), F.lit(False))


def split_on_entities(text: Column, separator: str) -> Column:
    """Split a text into plain and PII parts. ``separator`` must be regex-safe and must not occur in any text."""
    return _split_on_matches(text, F.lit(PII_PATTERN), RULES, separator)


def build_names_pattern(names: Column) -> Column:
    """Build a regex matching the words from ``extract_names`` in original, title or upper case; null if none."""

    def build_alternation(kind: str) -> Column:
        words = F.filter(names, lambda name: name["kind"] == kind)["word"]
        variants = F.flatten(
            F.transform(
                words, lambda word: F.array(word, F.initcap(word), F.upper(word))
            )
        )
        # Sort descending so that longer words are tried before their prefixes.
        return F.array_join(F.sort_array(F.array_distinct(variants), asc=False), "|")

    alternations = [
        F.coalesce(F.nullif(build_alternation(kind), F.lit("")), F.lit("(?!)"))
        for kind in NAME_KINDS
    ]
    # Han is written without spaces, so exclude its characters from the word boundary check.
    letter = r"[\p{L}&&\P{IsHan}]"
    pattern = rf"(?=[\p{{Lu}}\p{{Lo}}])(?<!{letter}){_pattern([{kind: '%s'} for kind in NAME_KINDS])}(?!{letter})"
    return F.when(F.size(names) > 0, F.format_string(pattern, *alternations))


def split_on_names(parts: Column, pattern: Column, separator: str) -> Column:
    """Split the plain-text parts further on each name word, including standalone mentions."""
    rules = [{kind: ""} for kind in NAME_KINDS]

    def split_part(part: Column, index: Column) -> Column:
        return F.when(
            index % len(SLOTS) == 0, _split_on_matches(part, pattern, rules, separator)
        ).otherwise(F.array(part))

    return F.when(pattern.isNull(), parts).otherwise(
        F.flatten(F.transform(parts, split_part))
    )


def entity_kind_at(index: Column) -> Column:
    """Return the entity kind of the part at ``index``, or null for plain text."""
    return F.lit([None if slot in ("text", "link") else slot for slot in SLOTS])[
        index % len(SLOTS)
    ]
