"""Word shingles of texts as hashes, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5  # words of a shingle
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: str | Column) -> Column:
    """Hashes of a text's lower-cased words, in order; a NULL text has none.

    A word is a run of ASCII letters, digits and characters outside ASCII.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: str, width: int = WORDS) -> Column:
    """Hashes of each run of ``width`` words of a column of word hashes.

    Fewer words are one shingle together; without words there is none.
    """
    column = F.col(words)
    runs = F.transform(
        F.sequence(F.lit(0), F.size(column) - width), lambda i: F.xxhash64(*(F.get(column, i + k) for k in range(width)))
    )
    short = F.transform(F.array(F.lit(0)), lambda _: F.xxhash64(column))
    none = F.slice(short, 1, 0)
    return F.when(F.size(column) >= width, runs).when(F.size(column) > 0, short).otherwise(none)
