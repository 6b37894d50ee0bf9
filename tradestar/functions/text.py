"""Letter-case helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uppercase_columns(df: DataFrame, columns) -> DataFrame:
    """Upper-case the listed text columns in place; other columns and rows are kept.

    Upper-casing is full Unicode.  Blanks are not trimmed, accents are kept and NULL stays
    NULL, so applying it twice equals applying it once.
    """
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def capitalized(col: Column) -> Column:
    """First character upper case, the rest lower case (``EXPORT`` -> ``Export``)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def word_title(col: Column) -> Column:
    """First letter of each blank-separated word upper case, all other letters lower.

    A letter after a hyphen or apostrophe stays lower case (``GUINEA-BISSAU`` ->
    ``Guinea-bissau``); signs before a word's first letter are kept (``(KEELING)`` ->
    ``(Keeling)``).
    """
    def titled(word: Column) -> Column:
        start = F.length(F.regexp_extract(word, r"^\P{L}*", 0))
        return F.concat(F.substr(word, F.lit(1), start), F.upper(F.substr(word, start + 1, F.lit(1))),
                        F.lower(F.substr(word, start + 2)))

    return F.array_join(F.transform(F.split(col, " "), titled), " ")
