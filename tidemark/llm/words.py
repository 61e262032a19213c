"""Words and shingles of a text column as Spark expressions.

The rules are those of ``textbytes``: words are runs of characters other than
ASCII white space, and only ``A``-``Z`` are lower-cased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """The 64-bit hash of each run of ``width`` words, in order.

    Fewer words make one shingle; a null text and one without words have none.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lowered, WHITE_SPACE), lambda word: word != "")

    def hashes(found: Column) -> Column:
        starts = F.when(F.size(found) > 0, F.sequence(F.lit(1), F.greatest(F.size(found) - width + 1, F.lit(1))))
        return F.transform(starts, lambda start: F.xxhash64(F.slice(found, start, width)))

    # Passing the words through an outer lambda splits the text once, not once per shingle.
    return F.coalesce(F.element_at(F.transform(F.array(words), hashes), 1), F.array().cast("array<long>"))
