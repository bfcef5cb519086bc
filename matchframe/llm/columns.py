"""Word columns built from SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Array of the runs of characters other than space and U+0009..U+000D.

    NULL and blank texts give an empty array.
    """
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.size(words(text)).cast("long")
