"""Lenient JSON payload decoding as column expressions over Spark's VARIANT type.

A payload is parsed once into a VARIANT; fields are looked up by exact,
case-sensitive name. A present field always yields a number: numbers are used
as they are (truncated toward zero for longs), numeric strings parse, booleans
give 1 and 0, and JSON null, other strings, arrays, objects and integers
outside the 64-bit range give 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON allows around tokens.
JSON_WHITESPACE = " \t\r\n"
PLAIN_NUMBER = r"^\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_char(text: Column | str) -> Column:
    """First character of ``text`` after JSON whitespace ('' when there is none)."""
    t = _c(text)
    ws = F.lit(JSON_WHITESPACE)
    # Trim a short head first; only text that starts with a long run of
    # whitespace needs the whole string trimmed.
    head = F.substring(F.call_function("ltrim", ws, F.substring(t, 1, 64)), 1, 1)
    return F.when(head != "", head).otherwise(F.substring(F.call_function("ltrim", ws, t), 1, 1))


def kind_of_first(first: Column) -> Column:
    """Kind of a JSON value from its first character."""
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .when(first.rlike("^[-0-9]$"), F.lit("number"))
    )


def json_kind(text: Column | str) -> Column:
    """Kind of the top-level JSON value of ``text``; only meaningful for text that parses."""
    return kind_of_first(first_char(text))


def parse_sealed(text: Column | str) -> Column:
    """Parse text as the first element of a list that ends with the text's own hash.

    The parser ignores what follows the first complete value, so the hash is
    only found behind text that is exactly one JSON value: see :func:`sealed_value`.
    """
    t = _c(text)
    return F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), F.sha2(t, 256), F.lit('"]')))


def is_whole(sealed: Column | str, text: Column | str) -> Column:
    """True when ``text``, parsed by :func:`parse_sealed`, is exactly one JSON value; else false or null."""
    return F.try_variant_get(_c(sealed), "$[1]", "string") == F.sha2(_c(text), 256)


def sealed_value(sealed: Column | str, text: Column | str) -> Column:
    """The VARIANT of ``text`` from :func:`parse_sealed`, or null when it is not one complete JSON value."""
    return F.when(is_whole(sealed, text), F.try_variant_get(_c(sealed), "$[0]", "variant"))


def parse_json_bytes(value: Column | str) -> Column:
    """Parse a binary payload; invalid UTF-8 counts as invalid JSON."""
    text = _c(value).cast("string")
    return F.when(F.call_function("is_valid_utf8", text), sealed_value(parse_sealed(text), text))


def top_level_type(variant: Column | str, text: Column | str) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; null when not parsed."""
    return F.when(_c(variant).isNotNull(), json_kind(text))


def _path(name: str) -> str:
    return "." + name if name.isidentifier() else "['" + name.replace("'", "\\'") + "']"


def sealed_field(sealed: Column | str, name: str) -> Column:
    """The exact-case field ``name`` of a parsed object as its own VARIANT; null when absent."""
    return F.try_variant_get(_c(sealed), "$[0]" + _path(name), "variant")


def lenient_double_of(field: Column | str) -> Column:
    """Lenient double of an extracted field VARIANT; null only when the field is null (absent)."""
    f = _c(field)
    number = F.when(reads_as_number(f), F.try_variant_get(f, "$", "double"))
    return F.when(f.isNotNull(), F.coalesce(number, F.lit(0.0)))


def lenient_long_of(field: Column | str) -> Column:
    """Lenient long of an extracted field VARIANT; null only when the field is null (absent).

    Anything but a 64-bit integer goes through an exact decimal, so the limits of the
    range hold to the last digit.
    """
    f = _c(field)
    exact = F.try_variant_get(f, "$", "decimal(38,18)").try_cast("bigint")
    number = F.when(F.schema_of_variant(f) == "BIGINT", F.try_variant_get(f, "$", "bigint")).when(
        reads_as_number(f), exact)
    return F.when(f.isNotNull(), F.coalesce(number, F.lit(0).cast("bigint")))


def reads_as_number(field: Column) -> Column:
    """False for strings that hold anything but a plain number; other values convert or give null."""
    return (F.schema_of_variant(field) != "STRING") | F.try_variant_get(field, "$", "string").rlike(PLAIN_NUMBER)
