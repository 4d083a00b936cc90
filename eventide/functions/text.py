"""Text decoding and tokenizing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column | str) -> Column:
    """Decode binary as UTF-8; each invalid byte sequence becomes U+FFFD. Null stays null."""
    return F.call_function("make_valid_utf8", F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for a null value."""
    col = F.col(value) if isinstance(value, str) else value
    return F.call_function("is_valid_utf8", col.cast("string"))


def space_tokens(line: Column | str) -> Column:
    """Split a line on U+0020 only, like a plain ``split(" ")`` that drops trailing empties.

    Leading and interior empty tokens stay, an empty line gives one empty
    token and a line of spaces only gives none. Tabs, carriage returns and
    other space characters are part of tokens. Null gives null.
    """
    col = F.col(line) if isinstance(line, str) else line
    # rtrim without a trim string removes U+0020 only.
    trimmed = F.rtrim(col)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
