"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, group_id) with group_id the smallest node of its component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label, so rounds grow with the logarithm of the longest chain. Labels
    only ever fall, so the rounds end on their own. Each round's labels are
    written once under the shared checkpoint folder, which cuts the lineage
    and survives the loss of an executor; the round's only other job looks
    for a label that changed.
    """
    both = stage(
        edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        nb = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
        proposed = nb.groupBy(F.col("a").alias("node")).agg(F.min("lb").alias("lmin"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("lmin", "label")).alias("label"), F.col("label").alias("old")
        )
        jumped = stage(
            stepped.alias("s")
            .join(labels.alias("t"), F.col("s.label") == F.col("t.node"), "left")
            .select(
                F.col("s.node").alias("node"),
                F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"),
                F.col("s.old").alias("old"),
            ),
            "labels",
        )
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select(F.col("node"), F.col("label").alias("group_id"))
