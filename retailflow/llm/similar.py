"""Link documents whose sets of word n-grams are alike, and group them by those links.

Texts with equal sets collapse into one first. Min-hash bands then say which sets to
compare: two sets just alike enough share none with a chance below one in 10**8.
Sets that bands connect meet in signature trees, whose nodes hold the combined bitmaps
and size ranges of the sets below: two trees are walked together, and a pair of nodes is
left as soon as its bitmaps and sizes rule out enough overlap. Exact overlaps decide about
every link. Links are counted where they are found, so a group of near copies costs a
comparison for each pair but no row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.components import connected_components
from retailflow.llm.rows import row_hash
from retailflow.llm.words import by_few_rows, in_slices, shingle_hashes, split_words
from retailflow.session import stage

_FANOUT = 8
_TILE_SETS, _TILE_BYTES = 1000, 16 << 20  # a side of a tree join at most, but for a single larger set
_LEAST_MISSED = 1e-8
_MOST_HASHES = 320
_COLUMNS = 1 << 15
_PARTS_OF_A_GROUP = 64
_FILTER_BITS = 1 << 26


def bands(percent: int) -> tuple[int, int]:
    """How many bands of how many min-hashes find sets of this likeness but for one pair in 10**8."""
    found = [(1, 1)]
    for rows in range(1, 33):
        p = (percent / 100) ** rows
        n = 1 if p == 1 else int(np.ceil(np.log(_LEAST_MISSED) / np.log1p(-p)))
        if rows * n <= _MOST_HASHES:
            found.append((n, rows))
    return found[-1]


def _min_hashes(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor, the smallest product with the upper halves of the values."""
    x = (values >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 256):
        product = factors[:, None] * x[i : i + 256]
        product ^= product >> np.uint32(15)
        np.minimum(out, (product * np.uint32(0x2C1B3C6D)).min(axis=1), out=out)
    return out


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(texts)
    hashes, begin = shingle_hashes(words.hashes(), words.first, width)
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        yield np.unique(hashes[a:b])


def _name(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def is_alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


class SignatureTree:
    """Levels of nodes over sets sorted by size; level 0 has one node for each set."""

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        flags = np.zeros((len(sets), bits), bool)
        for row, i in enumerate(self.order):
            flags[row, sets[i] % np.uint64(bits)] = True
        size = np.array([len(sets[i]) for i in self.order])
        signature = np.packbits(flags, axis=1).view(np.uint64)
        # Values of one set that share a bit; so much may its overlap exceed the common bits.
        shared = size - np.bitwise_count(signature).sum(axis=1, dtype=np.int64)
        self.levels = [(signature, size, size, shared)]
        while len(self.levels[-1][0]) > 1:
            signature, low, high, shared = self.levels[-1]
            at = np.arange(0, len(low), _FANOUT)
            reduce = lambda f, x, at=at: f.reduceat(x, at)
            self.levels.append((reduce(np.bitwise_or, signature), reduce(np.minimum, low), reduce(np.maximum, high), reduce(np.maximum, shared)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes one level down, and for each the position of its parent in ``nodes``."""
        child = nodes[:, None] * _FANOUT + np.arange(_FANOUT)
        there = child < len(self.levels[level - 1][0])
        return child[there], np.nonzero(there)[0]


def candidates(a: SignatureTree, b: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk two trees together; gives pairs of sets that the bitmaps and sizes don't rule out."""
    top = max(len(a.levels), len(b.levels)) - 1
    stack = [(top, np.array([0]), np.array([0]))]
    while stack:
        level, x, y = stack.pop()
        if len(x) > 4096:
            stack += [(level, x[i : i + 4096], y[i : i + 4096]) for i in range(0, len(x), 4096)]
            continue
        (bits_a, low_a, high_a, shared_a), (bits_b, low_b, high_b, shared_b) = (
            [part[i] for part in tree.levels[min(level, len(tree.levels) - 1)]] for tree, i in ((a, x), (b, y))
        )
        most = np.bitwise_count(bits_a & bits_b).sum(axis=1, dtype=np.int64) + np.minimum(shared_a, shared_b)
        most = np.minimum(most, np.minimum(high_a, high_b))
        keep = most * (100 + percent) >= percent * (low_a + low_b)
        keep &= (100 * high_a >= percent * low_b) & (100 * high_b >= percent * low_a)
        x, y = x[keep], y[keep]
        if not len(x):
            continue
        if not level:
            yield x, y
            continue
        # Only the tree that reaches this high is opened.
        if len(a.levels) > level:
            x, parent = a.children(level, x)
            y = y[parent]
        if len(b.levels) > level:
            y, parent = b.children(level, y)
            x = x[parent]
        stack.append((level - 1, x, y))


def overlaps(sets: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many values the sets at ``x`` and ``y`` share, for each pair of places."""
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    owner, column = np.repeat(np.arange(len(sets)), list(map(len, sets)))[common[at]], (np.cumsum(common) - 1)[at[common[at]]]
    both = np.zeros(len(x), np.int64)
    for start in range(0, int(common.sum()), _COLUMNS):  # a bit for each value that two sets have
        inside = (column >= start) & (column < start + _COLUMNS)
        flags = np.zeros((len(sets), min(_COLUMNS, -(-int(common.sum()) // 64) * 64)), bool)
        flags[owner[inside], column[inside] - start] = True
        bits = np.packbits(flags, axis=1).view(np.uint64)
        for i in range(0, len(x), 4096):
            both[i : i + 4096] += np.bitwise_count(bits[x[i : i + 4096]] & bits[y[i : i + 4096]]).sum(axis=1, dtype=np.int64)
    return both


def link(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All links between two lists of sets, or within the first if there is no second, as places in both lists joined."""
    every = left + (right or [])
    bits = 1 << min(16, max(10, int(4 * max(map(len, every), default=1)).bit_length()))
    a = SignatureTree(left, bits)
    b = SignatureTree(right, bits) if right is not None else a
    found = [np.zeros((2, 0), np.int64), *(np.stack(pair) for pair in candidates(a, b, percent))]
    x, y = np.concatenate(found, axis=1)
    if right is None:
        x, y = x[x < y], y[x < y]
    if not len(x):
        return x, y
    x, y = np.array(a.order)[x], np.array(b.order)[y] + (len(left) if right is not None else 0)
    size, both = np.array(list(map(len, every))), overlaps(every, x, y)
    alike = 100 * both >= percent * (size[x] + size[y] - both)
    return x[alike], y[alike]


def _first_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of n places, the first that the links (x, y) lead to."""
    first = np.arange(n)
    while True:
        new = first.copy()
        np.minimum.at(new, x, first[y])
        np.minimum.at(new, y, first[x])
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _chain(ties: DataFrame, node: str, others: str) -> DataFrame:
    """Few edges (a, b) that connect the same nodes as ``ties`` (node, and the list of others it is tied to).

    Each node keeps an edge to the first of its list; the list's neighbours get one edge each,
    which all nodes with these neighbours share.
    """
    sorted_ = ties.select(F.col(node).alias("node"), F.array_sort(F.array_distinct(others)).alias("others"))
    own = sorted_.select(F.col("node").alias("a"), F.get("others", F.lit(0)).alias("b")).where("a != b")
    pairs = F.zip_with(F.expr("slice(others, 1, size(others) - 1)"), F.expr("slice(others, 2, size(others) - 1)"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    between = sorted_.where(F.size("others") > 1).select(F.explode(pairs).alias("pair")).select("pair.a", "pair.b").distinct()
    return own.unionByName(between)


def _shared_bands(sets: DataFrame) -> DataFrame:
    """The bands of ``sets`` (set, keys) that several sets have: set, and the first set of the band.

    There are dozens of bands for each set, so they are dealt out once, with nothing but the set's name.
    """
    band = Window.partitionBy("key")
    banded = sets.select("set", F.explode("keys").alias("key"))
    return banded.select("set", F.min("set").over(band).alias("first"), F.max("set").over(band).alias("last")).where("first < last").select("set", "first")


def _likely_rows(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """Those of ``docs`` whose ``row`` is in ``needed``, and few others, found without sending texts to other tasks.

    A bit for the hash of each needed row goes to all tasks, in a bitmap whose size doesn't grow.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(_FILTER_BITS))
    marked = needed.select(place.alias("place"))
    bitmaps = marked.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = docs.withColumn("place", place).withColumn("bucket", F.bitmap_bucket_number("place"))
    return placed.join(F.broadcast(bitmaps), "bucket").where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns)


def _group(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """What group_similar returns, with each row's hash and that of the row that stands for its component."""
    n_bands, rows = bands(percent)
    factors = np.random.default_rng(11).integers(0, 1 << 31, n_bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    docs = by_few_rows(docs.select("doc_id", "text")).withColumn("row", row_hash())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            sizes, names, keys = [], [], []
            for values in _sets(batch["text"], width):
                sizes.append(len(values))
                names.append(_name(values) if len(values) else None)
                band = _min_hashes(values, factors).reshape(n_bands, rows)
                keys.append([int.from_bytes(hashlib.blake2b(x.tobytes() + bytes([k]), digest_size=8).digest(), "little", signed=True) for k, x in enumerate(band)] if len(values) else [])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "row": batch["row"], "n_shingles": pa.array(sizes, pa.int64()), "set": pa.array(names, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))}
            )

    read = stage(docs.mapInArrow(sketch, f"doc_id {id_type}, row binary, n_shingles long, set binary, keys array<long>"), "min-hashes")

    # The sets of each band, with its first; most bands have one set only and are left out.
    sets = read.where("set is not null").groupBy("set").agg(F.min("row").alias("row"), F.first("keys").alias("keys"), F.count("*").alias("copies"))
    sets = stage(sets, "sets")
    members = stage(_shared_bands(sets), "shared-bands")
    cluster = connected_components(_chain(members.groupBy("set").agg(F.collect_set("first").alias("firsts")), "set", "firsts"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            found = list(_sets(batch["text"], width))
            yield pa.record_batch({"set": pa.array(map(_name, found), pa.binary()), "values": pa.array([v.tobytes() for v in found], pa.binary())})

    needed = stage(sets.join(members.select("set").distinct(), "set", "left_semi").select("row"), "rows-to-compare")
    texts = _likely_rows(docs.select("row", "text"), needed).join(needed, "row").select("text")
    values = stage(texts.mapInArrow(exact, "set binary, values binary").dropDuplicates(["set"]), "exact-sets")

    waiting = stage(
        values.join(cluster.select(F.col("node").alias("set"), F.col("group_id").alias("cluster")), "set").join(sets.select("set", "copies"), "set"),
        "clusters",
    )
    links = stage(_link_clusters(waiting, percent), "links")
    ties = links.groupBy(F.col("a").alias("set")).agg(F.sum("n").alias("others"), F.collect_set("b").alias("firsts"))
    ties = stage(ties, "ties")
    component = connected_components(_chain(ties, "set", "firsts")).select(F.col("node").alias("set"), "group_id")

    # The first row of each group reaches its sets first, which are dealt out evenly, and then the rows by their set.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    linked = (
        read.where("set is not null").groupBy("set").agg(first.alias("first"), F.count("*").alias("copies"))
        .join(component, "set", "left").join(ties.select("set", "others"), "set", "left")
        .select("set", "first", F.coalesce("group_id", "set").alias("group_id"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
        .withColumn("part", F.pmod(F.xxhash64("set"), F.lit(_PARTS_OF_A_GROUP)))
    )
    linked = stage(linked, "linked-sets")
    parts = linked.groupBy("group_id", "part").agg(F.min("first").alias("first"))
    firsts = parts.groupBy("group_id").agg(F.min("first").alias("group_first"), F.collect_list("part").alias("parts"))
    firsts = firsts.select("group_id", "group_first", F.explode("parts").alias("part"))
    of_set = linked.join(firsts, ["group_id", "part"]).select("set", "n_links", "group_first")

    found, alone = read.select("doc_id", "row", "n_shingles", "set").join(of_set, "set", "left"), F.col("group_first").isNull()
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("group_first.doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row",
        F.when(alone, F.col("row")).otherwise(F.col("group_first.row")).alias("first_row"),
    )


def group_similar(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between sets of ``width``-word shingles.

    Two documents link when their shared shingles are at least ``percent`` % of all they
    have. Returns one row per input row: doc_id, n_shingles, component_id, the smallest
    doc_id that links lead to, and n_links, the number of other rows it links with. Words are runs of non-white-space, A-Z
    lower-cased; a text with fewer words has one shingle, all of them. A NULL text or
    one without words has none, links with nothing and is a component of its own. NULL
    ids are never the smallest; a component of only such rows has a NULL id.
    """
    return _group(docs, percent, width).drop("row", "first_row")


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row of each group of similar documents, that with the smallest doc_id, with all its columns.

    Rows without words all stay, but repeated rows (same doc_id and text) become one.
    """
    kept = stage(_group(docs, percent, width).where("row = first_row").select("row").distinct(), "rows-kept")
    return docs.join(kept, row_hash() == kept["row"], "left_semi").dropDuplicates(["doc_id", "text"])


def _link_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Count the links within clusters of ``sets`` (cluster, set, copies, values).

    Returns (a, b, n): n rows link with set a, and b is a set that those links lead to.
    A set can have several such rows, which add up. A large cluster is cut into blocks, and every two blocks meet in a task of their own.
    """
    # Sets link only if the smaller has percent % of the larger one's values, so a range of sizes meets itself and its neighbours.
    span = F.floor(F.log(F.length("values") / 8) / float(np.log(100 / percent) + 1e-9)).cast("int") if percent < 100 else (F.length("values") / 8).cast("int")
    deal = F.pmod(F.xxhash64("set"), F.lit(_PARTS_OF_A_GROUP))
    ranged = sets.withColumn("span", span).withColumn("deal", deal)
    sizes = ranged.groupBy("cluster", "span").agg(
        F.greatest(F.ceil(F.count("*") / _TILE_SETS), F.ceil(F.sum(F.length("values")) / _TILE_BYTES)).cast("int").alias("blocks")
    )
    near = sizes.select("cluster", F.explode(F.array(*(F.struct((F.col("span") + k).alias("span"), F.col("span").alias("other_span"), F.col("blocks").alias("other_blocks")) for k in (-1, 0, 1)))).alias("n"))
    near = near.select("cluster", "n.*").groupBy("cluster", "span").agg(F.collect_list(F.struct("other_span", "other_blocks")).alias("near"))
    # The layout of a cluster goes to each part of its sets, so a large cluster's sets don't meet in one task.
    dealt = ranged.select("cluster", "span", "deal").distinct()
    layout = dealt.join(sizes.join(near, ["cluster", "span"]), ["cluster", "span"])
    placed = ranged.join(layout, ["cluster", "span", "deal"])
    block = F.struct("span", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("part"))
    others = F.flatten(F.transform("near", lambda n: F.transform(F.sequence(F.lit(0), n["other_blocks"] - 1), lambda k: F.struct(n["other_span"].alias("span"), k.alias("part")))))
    tiles = placed.withColumn("own", block).withColumn("other", F.explode(others)).select(
        "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("block"), "set", "copies", "values"
    )

    def tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("set", "ascending")])
        values = [np.frombuffer(v.as_py(), np.uint64) for v in table["values"]]
        names = table["set"].to_pylist()
        one = table["i"][0].as_py() == table["j"][0].as_py()
        cut = len(values) if one else int(np.searchsorted(table["block"].to_numpy(), 1))
        x = y = np.zeros(0, np.int64)
        if cut and (one or cut < len(values)):
            x, y = link(values[:cut], None if one else values[cut:], percent)
        copies = table["copies"].to_numpy()
        n = (np.bincount(x, copies[y], len(values)) + np.bincount(y, copies[x], len(values))).astype(np.int64)
        first, linked = _first_linked(len(values), x, y), np.flatnonzero(n)
        return pa.table({"a": pa.array([names[i] for i in linked], pa.binary()), "b": pa.array([names[first[i]] for i in linked], pa.binary()), "n": n[linked]})

    return tiles.groupBy("cluster", "i", "j").applyInArrow(tile, "a binary, b binary, n long")
