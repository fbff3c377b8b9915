"""Mix sources of text to target weights by entropy balancing.

Every document starts at one copy. Among all rates between none and ``most`` copies that
give each source (or language, or any other margin) its target of words, entropy balancing
takes those that stray least from one copy for a word. In the dual problem each value of
a margin has one number, its tilt, and a document's rate is an exponential tilt of the
start, held below ``most``. Newton's method finds the tilts; it runs on sums for each
combination of margin values, never on single documents. Rates become whole copies in an
order given by a hash of the ids, so that the words taken meet the rates' sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import stage

WORD = r"[^\x20\x09-\x0D]+"
_LONGEST_STEP = 4.0
_STEPS_AT_ONCE = 4
_NEAR = 1e-9
_ROWS_OF_A_RUN = 200_000
_FILLS = 4


def weighted_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Share ``total`` among ``sources`` (size, weight, ...) by weight; adds ``target``.

    No target is above ``most`` times the source's size; what a source can't take goes
    to the others by weight. Sources are filled in order of how soon they are full.
    """
    full = most * F.col("size")
    order = Window.orderBy(full / F.col("weight"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(float(total)) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < full)
    common = F.max(F.when(F.col("_open"), F.col("_level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.coalesce(F.least(full, common * F.col("weight")), full).cast("double")).drop("_level", "_open")


def balance(cells: DataFrame, margins: dict[str, str], most: float = 2.0, rounds: int = 25) -> DataFrame:
    """Add ``rate``, the copies of each word, to ``cells`` (size, and the columns of ``margins``).

    ``margins`` names, for each column whose values have targets, the column that holds the
    target of the row's value. A cell is a combination of such values; ``size`` is its words.
    Targets that contradict each other are met as nearly as ``rounds`` allow.
    """
    tilts = {c: f"_tilt_{i}" for i, c in enumerate(margins)}
    cells = cells.withColumns({t: F.lit(0.0) for t in tilts.values()})
    # One copy is the start: a tilt of 0 gives a rate of 1.
    rate = F.lit(most) / (1 + (most - 1) * F.exp(-sum((F.col(t) for t in tilts.values()), F.lit(0.0))))
    for _ in range(rounds):
        for _ in range(_STEPS_AT_ONCE):
            for column, target in margins.items():
                value = Window.partitionBy(column)
                gap = F.col(target) - F.sum(F.col("size") * rate).over(value)
                slope = F.sum(F.col("size") * rate * (1 - rate / most)).over(value)
                step = F.when(slope > 0, F.greatest(F.lit(-_LONGEST_STEP), F.least(F.lit(_LONGEST_STEP), gap / slope))).otherwise(0.0)
                cells = cells.withColumn(tilts[column], F.col(tilts[column]) + step)
        cells = stage(cells, "tilts")
        gaps = [F.abs(F.sum(F.col("size") * rate).over(Window.partitionBy(c)) - F.col(t)) / F.greatest(F.col(t), F.lit(1.0)) for c, t in margins.items()]
        if (cells.select(F.greatest(*gaps, F.lit(0.0)).alias("gap")).agg(F.max("gap")).first()[0] or 0) < _NEAR:
            break
    return cells.withColumn("rate", rate).drop(*tilts.values())


def _running_total(rows: DataFrame, size: Column, runs: int) -> DataFrame:
    """Add ``_total``, the sum of ``size`` over a cell's rows up to and with this one, in order of ``_order``.

    A cell is cut into ``runs`` runs of the order, which add up on their own first.
    """
    rows = rows.withColumn("_size", size).withColumn("_run", F.pmod("_order", F.lit(runs)))
    sums = rows.groupBy("cell", "_run").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("cell").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("cell", "_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    here = Window.partitionBy("cell", "_run").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(sums, ["cell", "_run"]).withColumn("_total", F.col("_before") + F.sum("_size").over(here)).drop("_run", "_before", "_size")


def round_to_copies(rows: DataFrame, key: str) -> DataFrame:
    """Add ``copies`` to ``rows`` (key, cell, cell_size, size, rate): whole copies that meet each cell's rate.

    All rows get the rate rounded down; one more goes to rows in order of a hash of the key as long as
    the cell's words allow. What then remains is smaller than the next row, and is filled up with smaller ones.
    A last row follows if the cell's words are nearer with it than without.
    """
    runs = max(1, rows.count() // _ROWS_OF_A_RUN)
    least = F.floor(F.col("rate") + _NEAR)
    left = F.greatest(F.round((F.col("rate") - least) * F.col("cell_size")), F.lit(0)).cast("long")
    rows = rows.withColumns({"copies": least.cast("long"), "_left": left, "_more": F.lit(False), "_order": F.xxhash64(key, "size")})
    for _ in range(_FILLS):
        fits = ~F.col("_more") & (F.col("size") <= F.col("_left"))
        rows = _running_total(rows, F.when(fits, F.col("size")).otherwise(0), runs)
        rows = rows.withColumn("_now", fits & (F.col("_total") <= F.col("_left"))).drop("_total")
        rows = stage(rows, "copies")
        taken = rows.where("_now").groupBy("cell").agg(F.sum("size").alias("_taken"))
        rows = rows.join(taken, "cell", "left").withColumns(
            {"_left": F.col("_left") - F.coalesce("_taken", F.lit(0)), "_more": F.col("_more") | F.col("_now")}
        ).drop("_taken", "_now")
    off = F.abs(F.col("size") - F.col("_left"))
    last = rows.where(~F.col("_more") & (F.col("size") > 0)).groupBy("cell").agg(F.min(F.struct(off.alias("off"), "_order", "size")).alias("_last"))
    rows = rows.join(last, "cell", "left")
    is_last = (F.struct(off, "_order", "size") == F.col("_last")) & (F.col("_last.off") < F.col("_left"))
    more = F.col("_more") | F.coalesce(is_last, F.lit(False))
    return rows.withColumn("copies", F.col("copies") + more.cast("long")).drop("_left", "_more", "_order", "_last")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often to take each of ``docs`` (doc_id, source, text) so that sources have the given weights.

    Sources in order of their names, NULL last, take the weights in turn. The mix has ``share`` times the
    words of all documents, and no document more than ``most`` (a whole number) times. Returns one row per
    input row: doc_id, size (words; 0 for a NULL text), source_size, target (words of its source) and
    taken (words that the mix has of it).
    """
    sizes = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = stage(sources.withColumn("cell", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1), "sources")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("cell") % len(weights))
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    rated = balance(weighted_targets(sources.withColumn("weight", weight), total, most), {"cell": "target"}, most)
    rated = rated.select(F.col("source").alias("of_source"), "cell", F.col("size").alias("cell_size"), "target", "rate")
    rows = sizes.join(rated, F.col("source").eqNullSafe(F.col("of_source")))
    return round_to_copies(rows, "doc_id").select(
        "doc_id", "size", F.col("cell_size").alias("source_size"), "target", (F.col("copies") * F.col("size")).alias("taken")
    )
