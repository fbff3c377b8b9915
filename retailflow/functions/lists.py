"""Ordered, delimited lists such as ``"2 Bolt|10 Desk"``, built without one huge group.

A best-selling product can have most customers as buyers, so its list is
long. The list is built in two aggregation steps: first per owner and
range of item ids (``item_id`` divided by ``bucket_width``), then the
partial strings of each owner are joined in range order. So no long list is
sorted in one piece, and the result is exactly the single ordered list.

The entries are dealt out once, by owner, for both steps. The finished list
is one value, so all of its text reaches one task in any case; dealing by
range first would only send that text twice. What follows from an item's id,
its range and its number in the text, is worked out where the entry arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 4096


def ordered_list(
    entries: DataFrame,
    owner: str,
    item_id: str,
    label: str,
    sep: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    numbered: bool = False,
) -> DataFrame:
    """One row per owner with its labels joined by ``sep`` in ``item_id`` order.

    ``entries`` holds (owner, item_id, label) rows; rows whose label is NULL
    give no entry, and owners with no entry are absent (callers left-join
    the result, so an empty list reads as NULL). Repeated items stay; drop
    them before calling for a distinct list. With ``numbered``, each label
    comes after its item's id and a space.
    """
    sep_sql = sep.replace("'", "''")
    text = F.concat(F.col("_item").cast("string"), F.lit(" "), F.col("_label")) if numbered else F.col("_label")
    kept = (
        entries.where(F.col(label).isNotNull())
        .select(F.col(owner).alias("_owner"), F.col(item_id).alias("_item"), F.col(label).alias("_label"))
        .repartition("_owner")
        .select("_owner", "_item", text.alias("_label"), F.floor(F.col("_item") / F.lit(bucket_width)).alias("_bucket"))
    )
    partial = kept.groupBy("_owner", "_bucket").agg(
        F.expr(
            f"listagg(_label, '{sep_sql}') WITHIN GROUP (ORDER BY _item)"
        ).alias("_part")
    )
    return partial.groupBy("_owner").agg(
        F.expr(f"listagg(_part, '{sep_sql}') WITHIN GROUP (ORDER BY _bucket)").alias(out)
    ).withColumnRenamed("_owner", owner)
