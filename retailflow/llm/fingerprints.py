"""Fingerprints of documents for comparing texts of very different length.

A sketch keeps every shingle hash below a fixed share of the hash range. Long texts
get long sketches, so sketches of parts join into the sketch of the whole, and how
much of a short text lies in a long one can be read from the two sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.shingles import shingle_hashes, word_hashes

SCALE = 2  # one hash in so many is kept


def _kept(hashes: Column, scale: int) -> Column:
    """Of all hashes the distinct ones below the limit, sorted; if there is none, the smallest."""
    limit = -(1 << 63) + (1 << 64) // scale
    low = F.filter(hashes, lambda h: h < limit)
    return F.array_sort(F.array_distinct(F.when(F.exists(hashes, lambda h: h < limit), low).otherwise(F.slice(F.array_sort(hashes), 1, 1))))


def add_sketch(docs: DataFrame, text: str, sketch: str, scale: int = SCALE) -> DataFrame:
    """Add a column with the sorted sketch of a text column, or replace a column of its name.

    A text whose shingles all lie above the limit keeps its smallest one, so only a
    text without words (or NULL) has an empty sketch.
    """
    rows = docs.select(F.struct("*").alias("row"), word_hashes(text).alias("words")).select("row", shingle_hashes("words").alias("shingles"))
    made = rows.select("row", _kept(F.col("shingles"), scale).alias("made"))
    return made.select(F.col("row").withField(f"`{sketch}`", F.col("made")).alias("row")).select("row.*")


def merge(sketches: Column, scale: int = SCALE) -> Column:
    """The sketch of all shingles of some texts, from an array of their sketches.

    It equals the sketch of these shingles taken together: a hash above the limit, which
    stands in for a text without lower ones, goes when another text has lower ones.
    """
    return _kept(F.flatten(sketches), scale)


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two texts have in common, of all they have (0 to 1)."""
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(both / either)


def containment(part: str, whole: str) -> Column:
    """Estimated share of the first text's shingles that the second has (0 to 1)."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(sketch: str) -> Column:
    """A sketch as a string; equal texts have equal strings."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ".")
