"""Column functions on raw text shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null.

    Each word shrinks to one character together with the blanks after it,
    so a very long text never becomes an array of its words.
    """
    start = F.ltrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.length(F.regexp_replace(start, f"{WORD_CLASS}++{BLANK_CLASS}*+", "w")).cast("long")


def without_blanks(text: Column) -> Column:
    """``text`` without any white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANK_CLASS}++", "")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` beside all columns as one struct ``row``.

    Working columns added next to it cannot clash with columns of ``docs``;
    ``select("row.*")`` gives the rows back as they were.
    """
    return docs.select("doc_id", F.struct("*").alias("row"))
