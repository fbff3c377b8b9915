"""Telling rows of documents apart, and columns of our own from a caller's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash() -> Column:
    """128 bits of a row's ``doc_id`` and ``text``, so that even among billions of rows no two others agree."""
    halves = F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "doc_id", "text")
    return F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in halves)))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
