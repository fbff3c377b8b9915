"""Find passages of benchmark items in documents.

Windows as long as an item are laid over a document wherever it shares a shingle with
that item. Windows and items get SimHash fingerprints. An index of four 16-bit blocks,
with up to four changed bits in each, finds every pair whose fingerprints differ in
at most 19 bits; an exact comparison of the two sets of shingles, each counted as
often as it occurs, decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import row_hash
from retailflow.llm.shingles import shingle_hashes, word_hashes
from retailflow.session import stage

# An item index up to this many rows (of about 40 bytes) goes to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 500_000
_BLOCKS, _BITS = 4, 16
_CHANGED = 2  # bits changed in a block of either side

SIMHASH = """aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
    aggregate({0}, 0, (s, h) -> s + if(shiftright(h, b) & 1L = 1L, 1, -1)) > 0, shiftleft(1L, b), 0L))"""


def _changes(most: int) -> list[int]:
    """Masks that change up to ``most`` bits of a block."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(_BITS), n)]


def _index_keys(fingerprint: str) -> Column:
    """The blocks of a fingerprint with a few bits changed, each with its number."""
    masks = F.array(*map(F.lit, _changes(_CHANGED)))

    def keys(k: int) -> Column:
        block = F.shiftrightunsigned(fingerprint, _BITS * k).bitwiseAND(F.lit((1 << _BITS) - 1))
        return F.transform(masks, lambda mask: block.bitwiseXOR(mask) + (k << _BITS))

    return F.flatten(F.array(*map(keys, range(_BLOCKS))))


def _counted(shingles: str) -> Column:
    """Shingles told apart by how often they came before, so sets of them compare as bags."""
    ordered = F.array_sort(shingles)
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _leaks(docs: DataFrame, items: DataFrame, least_similarity: float) -> DataFrame:
    """What find_leaks returns, with the row (a hash of doc_id and text) of each leak."""
    items = (
        items.select("item_id", word_hashes("text").alias("words")).where(F.size("words") > 0)
        .withColumn("shingles", shingle_hashes("words"))
        .select("item_id", F.size("words").alias("n_words"), "shingles", F.expr(SIMHASH.format("shingles")).alias("item_print"))
    )
    items = stage(items.distinct(), "benchmark-items")
    anchors = items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()

    texts = docs.where("text is not null").select("doc_id", "text", row_hash().alias("row"))
    placed = texts.select("row", word_hashes("text").alias("words")).select("row", F.posexplode(shingle_hashes("words")).alias("at", "shingle"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start_word")
    windows = stage(placed.join(_small(anchors), "shingle").select("row", start, "n_words").distinct(), "windows")

    # Few documents have windows; Spark sees the written table's size and sends it to the documents if it is small.
    read = (
        texts.join(windows, "row").withColumn("words", word_hashes("text"))
        .select("doc_id", "row", "start_word", "n_words", F.slice("words", F.col("start_word") + 1, F.col("n_words")).alias("window"))
        .withColumn("found", shingle_hashes("window"))
        .select("doc_id", "row", "start_word", "n_words", "found", F.expr(SIMHASH.format("found")).alias("print"))
    )
    read = stage(read.distinct(), "window-prints")
    # These tables are small in bytes but dear to compare, so they are dealt to as many tasks as a shuffle has.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = read.select("print").repartition(tasks, "print").distinct().select("print", F.explode(_index_keys("print")).alias("key"))
    keys = items.select("item_print").distinct().select("item_print", F.explode(_index_keys("item_print")).alias("key"))
    near = prints.join(_small(keys), "key").where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) < _BLOCKS * (2 * _CHANGED + 1))
    pairs = read.join(near.select("print", "item_print").distinct(), "print").join(items.drop("n_words"), "item_print")
    compared = pairs.repartition(tasks, "row", "item_print").withColumns({"a": _counted("found"), "b": _counted("shingles")})
    similarity = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    return compared.withColumn("similarity", similarity).where(F.col("similarity") >= least_similarity).select(
        "row", "doc_id", "item_id", "start_word", "n_words", "similarity"
    )


def find_leaks(docs: DataFrame, items: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Compare every text of ``docs`` (doc_id, text) with all ``items`` (item_id, text).

    Returns doc_id, item_id, start_word, n_words and similarity (shared shingles of
    all, 0 to 1) of each window that is at least ``least_similarity`` like an item.
    Rows without text have no leaks; rows of equal doc_id and text count once.
    """
    return _leaks(docs, items, least_similarity).drop("row")


def drop_leaks(docs: DataFrame, items: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no passage of an item."""
    leaks = stage(_leaks(docs, items, least_similarity).select("row").distinct(), "leaking-rows")
    return docs.join(leaks, row_hash() == leaks["row"], "left_anti")
