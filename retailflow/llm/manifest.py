"""A manifest of a dataset as a Merkle tree whose nodes are stored by their content.

Rows become leaves, in order of their id, one tree for each group; the trees' roots are
the leaves of a top tree. A node is the SHA-256 of its children's digests and is stored
as a record (digest, children). To prove a row, a request starts at the root, finds the
record of the digest it stands on, goes on to the child that the next digit of the row's
rank names and keeps the other children as a segment of its path. The path, reversed,
leads from the leaf back to the root.

Requests that agree in their leading digits travel as one, so a level costs one row for
each node that requests pass, and no record is read by more than ``FANOUT`` of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8
_TOP = -1  # number of the tree above all groups
_SEGMENTS = "array<struct<left: string, right: string>>"


def digest_of(columns: list[str]) -> Column:
    """SHA-256 of the columns' values in hexadecimal digits.

    A value counts with its length in UTF-8 bytes, and NULL differs from any text, so
    different rows never read alike.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """A written manifest.

    ``leaves`` has a row (tree, position, size, id, digest) for each row of the dataset,
    ``levels`` the records of the groups' trees from the level above the leaves up, and
    ``top`` those of the tree above them. ``subroots`` has each tree's number, root and
    height. ``root`` is None for an empty dataset.
    """

    columns: list[str]
    key: str
    leaves: DataFrame
    levels: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame] = field(default_factory=list)
    root: str | None = None


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _leaves(docs: DataFrame, columns: list[str], key: str, group: str, path: str) -> DataFrame:
    """Number each row within its group by id, without gathering a group in one task.

    Ranges of (group, id) are sorted apart from each other; how many rows of a group stand
    in earlier ranges comes from one small row for each group and range.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(key).alias("id"), digest_of(columns).alias("digest"))
    order = ["group", "id", "digest"]
    placed = _write(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), f"{path}/rows")
    part = F.shiftright("at", 33)
    runs = placed.groupBy("group", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    within = Window.partitionBy("group")
    earlier = F.coalesce(F.sum("n").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select(
        F.col("group").alias("of_group"), "part", (F.col("first") - earlier).alias("start"), F.sum("n").over(within).alias("size"),
        (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long").alias("tree"),
    )
    same = F.col("group").eqNullSafe(F.col("of_group")) & (part == F.col("part"))
    return _write(placed.join(starts, same).select("tree", (F.col("at") - F.col("start")).alias("position"), "size", "id", "digest"), f"{path}/leaves")


def _grow(nodes: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (tree, position, size, digest), and (tree, digest, height) of each root."""
    levels, columns = [], ["tree", "position", "size", "digest"]
    nodes = nodes.select(*columns)
    roots = [nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        size = -(-size // FANOUT)
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"]
        runs = nodes.where("size > 1").groupBy("tree", F.expr(f"position div {FANOUT}").alias("position")).agg(
            F.ceil(F.max("size") / FANOUT).alias("size"), children.alias("children")
        )
        levels.append(_write(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{path}/level={len(levels) + 1}"))
        nodes = levels[-1].select(*columns)
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
    return levels, reduce(DataFrame.unionByName, roots)


def write_manifest(docs: DataFrame, path: str, columns: list[str], key: str, group: str) -> Manifest:
    """Write the manifest of ``docs`` over the named columns to ``path``, which must not exist yet.

    ``key`` orders the rows of each ``group`` (NULL first, as among groups); rows with the
    same key follow in order of their digests. Repeated rows are leaves of their own.
    """
    leaves = _leaves(docs, columns, key, group, path)
    levels, roots = _grow(leaves, f"{path}/groups")
    subroots = _write(roots, f"{path}/subroots")
    among = subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.count("*").over(Window.partitionBy()).alias("size"), "digest")
    top, root = _grow(among, f"{path}/top")
    found = root.first()
    return Manifest(columns, key, leaves, levels, subroots, top, found and found["digest"])


def _descend(frontier: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Take ``requests`` (tree, position, ...) one level down from the nodes of ``frontier`` above them."""
    opened = frontier.join(records.select("digest", "children").dropDuplicates(["digest"]), "digest").select(
        "tree", F.col("position").alias("parent"), "subroot", "path", "children"
    )
    digit = (F.col("position") % FANOUT).cast("int")
    others = F.struct(
        F.array_join(F.slice("children", F.lit(1), digit), "").alias("left"),
        F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("right"),
    )
    return requests.withColumn("parent", F.expr(f"position div {FANOUT}")).join(opened, ["tree", "parent"]).select(
        *requests.columns, "subroot", F.get("children", digit).alias("digest"), F.concat("path", F.array(others)).alias("path")
    )


def _ahead(requests: DataFrame, level: int) -> DataFrame:
    """The nodes of a level that requests for leaves pass."""
    return requests.select("tree", F.expr(f"position div {FANOUT**level}").alias("position")).distinct()


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add (subroot, digest, path) to each of ``requests`` (tree, position, ...) for leaves.

    ``path`` leads from the leaf to the root; each segment has the digests to the left and
    to the right of the node on the way, joined. Requests for leaves that don't exist are dropped.
    """
    spark = requests.sparkSession
    start = spark.createDataFrame([(_TOP, 0, manifest.root)], "tree long, position long, digest string")
    frontier = start.select("*", F.lit(None).cast("string").alias("subroot"), F.array().cast(_SEGMENTS).alias("path"))
    trees = requests.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("position")).distinct()
    for level in range(len(manifest.top), 0, -1):
        frontier = _descend(frontier, manifest.top[level - 1], _ahead(trees, level - 1)).select(*frontier.columns)
    entries = frontier.select(F.col("position").alias("tree"), "path").join(manifest.subroots, "tree").select(
        "tree", F.lit(0).cast("long").alias("position"), "digest", F.col("digest").alias("subroot"), "path", "height"
    )
    at = lambda height: entries.where(F.col("height") == height).drop("height")
    alone = requests.join(at(0).drop("position"), "tree")
    frontier = at(len(manifest.levels))
    for level in range(len(manifest.levels), 1, -1):
        below = _descend(frontier, manifest.levels[level - 1], _ahead(requests, level - 1)).select(*frontier.columns)
        frontier = below.unionByName(at(level - 1))
    found = _descend(frontier, manifest.levels[0], requests).unionByName(alone) if manifest.levels else alone
    return found.withColumn("path", F.reverse("path"))


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verify(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Check ``rows``, which have the manifest's columns, against it.

    Returns for each row its id under the key's name, leaf, subroot and root as written,
    proof_sha256 (of the digests beside its path, from the leaf up), folded_root, that the
    row as given leads to, and verified. Rows that share an id, NULL included, are matched with its
    leaves in order of their digests. A row whose id has no leaf left is not verified.
    """
    nth = lambda df: df.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("digest")))
    given = nth(rows.select(F.col(manifest.key).alias("id"), digest_of(manifest.columns).alias("digest")))
    given = given.select(F.col("id").alias("given_id"), F.col("digest").alias("given"), F.col("nth").alias("given_nth"))
    leaves = nth(manifest.leaves.select("tree", "position", "id", "digest")).drop("digest")
    same = F.col("id").eqNullSafe(F.col("given_id")) & (F.col("nth") == F.col("given_nth"))
    both = given.join(leaves, same, "left")
    proved = prove(manifest, both.where("tree is not null").select("tree", "position", "given_id", "given"))
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    found = proved.select(
        F.col("given_id").alias(manifest.key), F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(beside, 256).alias("proof_sha256"), fold("given").alias("folded_root"),
    )
    unknown = both.where("tree is null").select(
        F.col("given_id").alias(manifest.key), *(F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot")), F.lit(manifest.root).cast("string").alias("root"),
        *(F.lit(None).cast("string").alias(c) for c in ("proof_sha256", "folded_root")),
    )
    return found.unionByName(unknown).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
