"""Text functions: the word tokenizer, upper-casing and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(value: Column | str) -> Column:
    """Split a line at every single space (U+0020), the way ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped; an
    empty line gives one empty token and a line of spaces only gives none.
    Tokens are verbatim: case, punctuation, tabs and other Unicode are kept.

    ``rtrim`` removes only trailing U+0020, so dropping trailing empty tokens
    is the same as splitting the right-trimmed line.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v)
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(value: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep``, keeping all fields, empty ones included."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, sep if sep not in ".$|()[]{}^?*+\\" else "\\" + sep, -1)


def to_upper(value: Column | str) -> Column:
    """Upper-case by full Unicode rules, independent of any locale ('weiß' -> 'WEISS')."""
    v = F.col(value) if isinstance(value, str) else value
    return F.upper(v)


def code_point_length(value: Column | str) -> Column:
    """Number of Unicode code points; combining marks and spaces count."""
    v = F.col(value) if isinstance(value, str) else value
    return F.char_length(v)


def utf16_length(value: Column | str) -> Column:
    """Number of UTF-16 code units, as Java's ``String.length()`` counts."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.octet_length(F.encode(v, "UTF-16BE")) / 2).cast("int")
