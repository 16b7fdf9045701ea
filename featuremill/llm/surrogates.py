"""Column expressions that generate keyed, format-preserving surrogates for PII values.

An entity is identified by its kind and its ``identity``, a normalized value independent of a mention's formatting.
A surrogate is generated for the identity and then formatted to match each mention.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuremill.functions.expressions import evaluate_once, literal
from featuremill.llm.pii_detection import NUMBER_KINDS
from featuremill.llm.pii_names import GIVEN_NAMES, HAN_SURNAMES, NAME_KINDS

# Number of attempts that pick a given name from the list, and that preserve a value's length; later ones are longer.
NAME_LIST_ATTEMPTS = 2
STRICT_ATTEMPTS = 12

DIGITS = "0123456789"
LETTERS = {
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρστφχ", "αεηιο"),
    "Arabic": ("بتجحدرسعفقكلمنه", "اوي"),
}
HAN_CHARACTERS = "安白成东方高和华江金林明平山天文西新云中"

# Replacement alphabet for a character, selected by the first matching pattern.
ALPHABETS = {
    r"\d": DIGITS,
    **{f"(?iu)[{vowels}]": vowels for _, vowels in LETTERS.values()},
    **{rf"\p{{Is{script}}}": consonants for script, (consonants, _) in LETTERS.items()},
    r"\p{IsHebrew}": "אבגדהוזחטילמנסערשת",
    r"\p{IsHan}": HAN_CHARACTERS,
    r"\p{L}": LETTERS["Latin"][0],
}

# Suffixes for synthetic names, by kind and script. Russian and Greek surnames are also gendered.
NAME_ENDINGS = {
    "female_name Latin": ["a", "ina", "elle", "ia"],
    "male_name Latin": ["o", "an", "us", "ert"],
    "given_name Latin": ["i", "en", "y", "is"],
    "surname Latin": ["son", "er", "ez", "ard", "ini"],
    "female_name Cyrillic": ["ина", "ия", "ана"],
    "male_name Cyrillic": ["ий", "ан", "ей"],
    "given_name Cyrillic": ["я", "а"],
    "surname Cyrillic": ["ов", "ин", "ев"],
    "feminine surname Cyrillic": ["ова", "ина", "ева"],
    "female_name Greek": ["ία", "ίνα", "ική"],
    "male_name Greek": ["ιος", "ης", "ας"],
    "given_name Greek": ["ης", "ία"],
    "surname Greek": ["όπουλος", "ίδης", "άκης"],
    "feminine surname Greek": ["οπούλου", "ίδου", "άκη"],
    "female_name Arabic": ["ة", "ية"],
    "male_name Arabic": ["ان", "يم"],
    "given_name Arabic": ["ال", "ام"],
    "surname Arabic": ["ي", "اوي", "اني"],
}


def _case_when(
    value: Column, branches: Iterable[tuple[Iterable[str], Column]], otherwise: Column
) -> Column:
    return reduce(
        lambda acc, branch: acc.when(value.isin(*branch[0]), branch[1]), branches, F
    ).otherwise(otherwise)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _draw(seed: Column, index: Column | int, choice_count: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(index)), F.lit(choice_count)).cast("int")


def _draw_letter(seed: Column, index: Column, alphabet: Column) -> Column:
    return F.substring(alphabet, 1 + _draw(seed, index, F.length(alphabet)), F.lit(1))


def _build_string(length: Column, char_at: Callable[[Column], Column]) -> Column:
    """Build a string of ``length`` characters by applying ``char_at`` to each index."""
    return F.array_join(
        F.transform(
            F.array_repeat(F.lit(0), length.cast("int")),
            lambda _, index: char_at(index),
        ),
        "",
    )


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Strip punctuation from numbers, leave secrets unchanged and lowercase everything else."""
    alphanumeric = F.regexp_replace(mention, "[^A-Z0-9]", "")
    return _case_when(
        kind, [(NUMBER_KINDS, alphanumeric), (["secret"], mention)], F.lower(mention)
    )


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom one of the same class, script and case."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = reduce(
            lambda acc, rule: acc.when(char.rlike(rule[0]), rule[1]),
            ALPHABETS.items(),
            F,
        )
        replacement = evaluate_once(
            alphabet, lambda letters: _draw_letter(seed, index, letters)
        )
        return F.coalesce(
            F.when(char == F.lower(char), replacement).otherwise(F.upper(replacement)),
            char,
        )

    return F.array_join(F.transform(_split_characters(value), replace_char), "")


def _randomize_hex(value: Column, seed: Column) -> Column:
    def replace_digits(digits: Column) -> Column:
        chars = _split_characters(value)
        return F.transform(
            chars,
            lambda char, index: F.when(char == ":", char).otherwise(
                _draw_letter(seed, index, digits)
            ),
        )

    alphabet = F.when(value == F.lower(value), DIGITS + "abcdef").otherwise(
        DIGITS + "ABCDEF"
    )
    return F.array_join(evaluate_once(alphabet, replace_digits), "")


def _with_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.reverse(_split_characters(payload)), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _randomize_ipv4(value: Column, seed: Column, extra_attempts: Column) -> Column:
    """Randomize octets, preserving their digit counts. Later attempts allow any octet value, then append octets."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        digit_count = F.when(extra_attempts > 0, 0).otherwise(F.length(octet))
        return F.lit([0, 1, 10, 100])[digit_count] + _draw(
            seed, index, F.lit([256, 9, 90, 155])[digit_count]
        )

    extra_octets = F.array_repeat(
        F.lit("0"), (extra_attempts / STRICT_ATTEMPTS).cast("int")
    )
    return F.array_join(
        F.transform(
            F.concat(F.split(value, r"\."), extra_octets), randomize_octet
        ).cast("array<string>"),
        ".",
    )


def _name(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """Pick a listed name of the same gender and script, falling back to a synthetic name with a matching suffix.

    A Han name is a single word, replaced by a common surname followed by enough characters to match its length.
    """
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "Cyrillic").when(
        value.rlike(r"\p{IsGreek}"), "Greek"
    )
    script = script.when(value.rlike(r"\p{IsArabic}"), "Arabic").otherwise("Latin")
    is_feminine = (kind == "surname") & value.rlike("(?:[ая]|[αάηή]|ο[υύ])$")
    lookup_key = F.concat_ws(" ", F.when(is_feminine, "feminine"), kind, script)
    known_names = {
        " ".join(key): [name.lower() for name in names]
        for key, names in GIVEN_NAMES.items()
    }
    candidates, endings = (
        literal(table, "map<string, array<string>>")[lookup_key]
        for table in (known_names, NAME_ENDINGS)
    )
    letters = literal(LETTERS, "map<string, array<string>>")[script]
    stem = _build_string(
        3 + 2 * F.floor(attempt / 4),
        lambda index: _draw_letter(seed, index, letters[index % 2]),
    )
    listed_name = F.when(
        (attempt < NAME_LIST_ATTEMPTS) & candidates.isNotNull(),
        candidates[_draw(seed, -1, F.size(candidates))],
    )
    han_given_name = _build_string(
        F.length(value) - 1 + attempt / 4,
        lambda index: _draw_letter(seed, index, F.lit(HAN_CHARACTERS)),
    )
    han_name = F.when(
        value.rlike(r"^\p{IsHan}"),
        F.concat(_draw_letter(seed, F.lit(-1), F.lit(HAN_SURNAMES)), han_given_name),
    )
    return F.coalesce(
        han_name, listed_name, F.concat(stem, endings[_draw(seed, -1, F.size(endings))])
    )


def derive_seed(secret: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """Derive the seed for all draws in one attempt. It cannot be computed for a guessed value without the secret."""
    inner_hash = F.sha2(
        F.concat_ws("\n", F.lit(secret), kind, attempt.cast("string"), identity), 256
    )
    return F.sha2(F.concat(F.lit(secret), inner_hash), 256)


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, attempt: Column
) -> Column:
    """Generate an entity's candidate surrogate for the given ``attempt``.

    Card numbers keep their first digit and IBANs their country code, and both get valid check digits; email addresses
    keep their top-level domain. Later attempts produce longer values so that an unused surrogate always exists.
    """
    extra_attempts = F.greatest(F.lit(0), attempt - STRICT_ATTEMPTS + 1)
    padding = F.repeat(F.lit("0"), extra_attempts)
    padded = F.concat(identity, padding)
    randomized = _randomize_characters(
        F.when(kind.isin("email", "address"), F.concat(padding, identity)).otherwise(
            padded
        ),
        seed,
    )

    def apply_kind_rules(candidate: Column) -> Column:
        first_digit = _draw_letter(seed, F.lit(-1), F.lit(DIGITS[2:]))
        rest = F.substr(candidate, F.lit(2))
        tld = F.regexp_extract(identity, r"\.[^.]*$", 0)
        branches = [
            (
                ["email"],
                F.concat(F.left(candidate, F.length(candidate) - F.length(tld)), tld),
            ),
            (
                ["phone", "address"],
                F.concat(
                    F.when(identity.startswith("0"), "0").otherwise(first_digit), rest
                ),
            ),
            (
                ["card"],
                _with_luhn_digit(
                    F.concat(F.left(identity, F.lit(1)), F.substr(candidate, F.lit(3)))
                ),
            ),
            (
                ["iban"],
                _with_iban_digits(
                    F.left(identity, F.lit(2)), F.substr(candidate, F.lit(5))
                ),
            ),
        ]
        return _case_when(kind, branches, candidate)

    return (
        F.when(kind.isin(*NAME_KINDS), _name(kind, identity, seed, attempt))
        .when(kind == "ipv4", _randomize_ipv4(identity, seed, extra_attempts))
        .when(
            kind.isin("device", "secret") & identity.rlike(r"^[\p{XDigit}:]+$"),
            _randomize_hex(padded, seed),
        )
        .otherwise(evaluate_once(randomized, apply_kind_rules))
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format the surrogate to match a mention's punctuation (for numbers) or case. Secrets are not reformatted."""
    punctuated = F.zip_with(
        F.split(mention, "[A-Z0-9]"),
        _split_characters(surrogate),
        lambda separator, char: F.concat_ws("", separator, char),
    )
    case_matched = F.zip_with(
        _split_characters(mention),
        _split_characters(surrogate),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    formatted_name = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    branches = [
        (NUMBER_KINDS, F.array_join(punctuated, "")),
        (NAME_KINDS, formatted_name),
        (["secret"], surrogate),
    ]
    return _case_when(kind, branches, F.array_join(case_matched, ""))
