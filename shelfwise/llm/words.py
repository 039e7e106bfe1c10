"""Fast splitting of texts into words, the same in Python tasks and in Spark expressions.

A word is a run of ASCII letters, digits and non-ASCII characters, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BREAKS = "[\\x00-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7f]+"
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words in UTF-8; none for a null or empty text."""
    return (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES).split()


def words_in(text: Column) -> Column:
    """The words as an array of strings (with an empty string at a break at either end)."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS)
