"""Text in a form that compares alike whatever its case and spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}+"
WORD = r"[\p{L}\p{Nd}]+"


def lower_letters(text: str | Column) -> Column:
    """Each letter in lower case, whatever stands beside it.

    ``lower`` alone writes a capital sigma differently at the end of a word and
    turns a dotted capital I into two characters.
    """
    return F.lower(F.translate(text, "Σİ", "σi"))


def reduced_name(name: str | Column) -> Column:
    """Lower case, no white space at the ends, one space for each run inside."""
    return F.trim(F.regexp_replace(lower_letters(name), WHITE_SPACE, " "))


def distinct_words(text: str | Column) -> Column:
    """The different runs of letters and digits in a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(lower_letters(text), F.lit(WORD), F.lit(0)))
