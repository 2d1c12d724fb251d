"""Parsing JSON message text with built-in Spark expressions.

Messages are parsed once into ``map<string,string>``: the map tells a missing
key apart from an explicit ``null`` and keeps each value's raw text, so numbers
sent as JSON numbers or as quoted text are validated by the same rules.
Everything here stays inside whole-stage code generation; no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, with optional surrounding white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"

# A decimal number with an optional exponent; no type suffixes, hexadecimal digits or words.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# ISO-8601 date-time with seconds, an optional fraction and a zone (Z or +hh:mm).
ISO_INSTANT_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def sole_json(text: Column, element: str) -> Column:
    """Parse text that is one JSON object and nothing else into the map or struct type ``element``; null for anything else.

    The text is parsed as the first of two array elements. The second holds the text's own hash under the
    key ``own``, which a struct type must have as a string, so text that closes the array early or adds elements is bad JSON.
    """
    own = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"own":"'), own, F.lit('"}]')), f"array<{element}>", {"allowSingleQuotes": "false"})
    return F.when((F.size(both) == 2) & (F.get(both, 1)["own"] == own), F.get(both, 0))


def json_object(text: Column) -> Column:
    """Parse JSON object text into ``map<string,string>``; null for bad JSON or a non-object.

    Nested objects and arrays are kept as their JSON text, strings unquoted,
    numbers and booleans as written. Anything before or after the object makes it bad JSON.
    """
    return sole_json(text, "map<string,string>")


def parse_once(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    The value comes out of a one-element ``explode`` (a Generate node), which
    filters on derived columns cannot be pushed beneath. Without it, a filter
    such as ``reason IS NULL`` is pushed below the projection and the JSON
    parse is inlined into every reference to the parsed object.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def has_key(obj: Column, key: str) -> Column:
    """True when the parsed object has ``key`` (even with a null value); false otherwise."""
    return F.coalesce(F.map_contains_key(obj, F.lit(key)), F.lit(False))


def raw(obj: Column, key: str) -> Column:
    """The raw text of ``key`` in a parsed object, or null when missing or null."""
    return F.try_element_at(obj, F.lit(key))


def strict_integer(text: Column) -> Column:
    """Integer value of text such as ``12``, ``" 12 "`` or ``"+12"``; null for anything else.

    Decimals (``12.5``, ``12.0``), digit separators (``1_000``), words and values
    outside the bigint range give null.
    """
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def blank_as_zero(text: Column) -> Column:
    """Like :func:`strict_integer`, but exactly ``""`` means 0 (not null, not white space)."""
    return F.when(text == F.lit(""), F.lit(0).cast("bigint")).otherwise(strict_integer(text))


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 date-time with seconds and ``Z`` or an offset into a timestamp.

    The zone is always explicit, so the result does not depend on the session
    time zone. Anything else, or an impossible date, gives null.
    """
    return F.when(text.rlike(ISO_INSTANT_TEXT), text.try_cast("timestamp"))


def to_double(text: Column) -> Column:
    """Decimal text (or a JSON number's text) as a double; null when unparseable."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """Name the first failed rule: ``checks`` are ``(failed, reason)`` pairs in order.

    Null when every rule passes, so ``reason IS NULL`` marks an accepted row.
    """
    out = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def missing_keys(obj: Column, keys: tuple[str, ...], prefix: str = "") -> list[tuple[Column, str]]:
    """Reject rules for keys that must be present (a null value still counts as present)."""
    return [(~has_key(obj, k), f"missing key {prefix}{k}") for k in keys]
