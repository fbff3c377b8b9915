"""Change processing: apply order-line and product changes as if one at a time.

A change row is one single-row statement (insert, update or delete of an
order line, or an update of a product). A batch must give the same tables
as applying its changes one by one in ``seq`` order, where a refused change
alters nothing.

How the work is split:

* Deduplication, quarantine, price lookups, renames and all refreshes are
  DataFrame joins, windows and aggregations.
* Whether a change is accepted depends on the stock left by every earlier
  accepted change of its product, and on which lines exist at that moment.
  That part is a sequential fold, and the only step in Python. Each product
  is folded on its own: the changes are hash-partitioned by product, sorted
  by seq, and streamed through ``mapInPandas``. A busy product is cut into
  segments where its stock is set directly, as the stock from there on no
  longer depends on what came before; its segments are folded in parallel.
* Some facts cross these borders: a line moved to another product, and a
  line that several segments touch. The folds exchange them in rounds, until
  what each assumed is what the others found (:func:`run_fold`).
* Everything the fold needs from the store (does the named line exist, with
  what quantity and price; do the order and products exist; opening stock;
  the product's price at that moment) is attached by joins beforehand, so a
  fold carries only its own changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow import schemas as S
from retailflow.functions.asof import DEFAULT_CHUNK_WIDTH, asof_before
from retailflow.functions.components import connected_components
from retailflow.session import stage

PRODUCT_ONLY = "product_only"
ANY_CHANGE = "any_change"

# ---------------------------------------------------------------- feed


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are identical deliveries of one change."""
    cols = [f.name for f in S.LINE_CHANGES.fields]
    return changes.groupBy("seq").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in cols if c != "seq"]
    ).select(*cols)


def _lists(col: str) -> F.Column:
    return F.coalesce(F.array_contains(F.col("set_cols"), F.lit(col)), F.lit(False))


def quarantine_reason() -> F.Column:
    """The reason a change cannot be applied at all, or NULL."""
    op = F.col("op")
    is_line = op.isin(*S.LINE_OPS)
    is_product = op == F.lit("product_update")
    line_bad_cols = F.exists(F.col("set_cols"), lambda c: ~c.isin(*S.LINE_UPDATE_COLS) | c.isNull())
    product_bad_cols = F.exists(
        F.col("set_cols"), lambda c: ~c.isin(*S.PRODUCT_UPDATE_COLS) | c.isNull()
    )
    no_cols = F.col("set_cols").isNull() | (F.size("set_cols") == 0)
    null_assign = (_lists("order_id") & F.col("new_order_id").isNull()) | (
        _lists("product_id") & F.col("new_product_id").isNull()
    )
    return (
        F.when(op.isNull() | ~op.isin(*S.VALID_OPS), "invalid_op")
        .when(is_line & (F.col("order_id").isNull() | F.col("product_id").isNull()), "null_key")
        .when(is_product & F.col("product_id").isNull(), "null_key")
        .when((op == "line_update") & (no_cols | line_bad_cols | null_assign), "bad_set_cols")
        .when(is_product & (no_cols | product_bad_cols), "bad_set_cols")
    )


def quarantine_changes(deduped: DataFrame) -> DataFrame:
    """Changes that cannot be applied at all, with the first reason that applies."""
    return (
        deduped.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("seq", "op", "reason")
    )


def change_feed(deduped: DataFrame) -> DataFrame:
    """The applicable changes with the source and resulting line key spelled out.

    ``src_*`` is the line (or product) the change names; ``dst_*`` is the
    line it leaves behind (NULL for deletes and product updates).
    """
    ok = deduped.where(quarantine_reason().isNull())
    op = F.col("op")
    upd = op == "line_update"
    return ok.select(
        "seq",
        "ts",
        "op",
        F.col("order_id").alias("src_order"),
        F.col("product_id").alias("src_product"),
        F.when(op == "line_insert", F.col("order_id"))
        .when(upd, F.when(_lists("order_id"), F.col("new_order_id")).otherwise(F.col("order_id")))
        .alias("dst_order"),
        F.when(op == "line_insert", F.col("product_id"))
        .when(upd, F.when(_lists("product_id"), F.col("new_product_id")).otherwise(F.col("product_id")))
        .alias("dst_product"),
        (upd & _lists("product_id")).alias("sets_product"),
        (upd & _lists("quantity")).alias("sets_quantity"),
        "quantity",
        (upd & _lists("unit_price")).alias("sets_unit_price"),
        "unit_price",
        ((op == "product_update") & _lists("name")).alias("sets_name"),
        "name",
        ((op == "product_update") & _lists("current_price")).alias("sets_price"),
        "current_price",
        ((op == "product_update") & _lists("qty_on_hand")).alias("sets_stock"),
        "qty_on_hand",
    )


# ---------------------------------------------------------------- groups


def product_links(feed: DataFrame) -> DataFrame:
    """Edges (a, b) between the old and new product of every line move."""
    return (
        feed.where(
            (F.col("op") == "line_update")
            & F.col("sets_product")
            & (F.col("dst_product") != F.col("src_product"))
        )
        .select(F.col("src_product").alias("a"), F.col("dst_product").alias("b"))
        .distinct()
    )


def linked_product_groups(feed: DataFrame) -> DataFrame:
    """Products linked by line moves, with the smallest product id of their group."""
    groups = connected_components(product_links(feed))
    return groups.select(F.col("node").alias("product_id"), "group_id")


# ---------------------------------------------------------------- fold input


def _with_prices(feed: DataFrame, product: DataFrame, chunk_width: int) -> DataFrame:
    """Attach ``price_then``: the resulting product's price just before each line change."""
    known = product.select("product_id")
    price_events = (
        feed.where(F.col("sets_price"))
        .join(known, feed.src_product == known.product_id, "left_semi")
        .select(F.col("src_product").alias("product_id"), "seq", F.col("current_price").alias("price"))
    )
    requests = feed.where(F.col("dst_product").isNotNull()).select(
        F.col("dst_product").alias("product_id"), "seq"
    )
    found = asof_before(requests, price_events, "product_id", "seq", "price", "price_then", chunk_width)
    loaded = product.select("product_id", F.col("current_price").alias("_loaded_price"))
    found = found.join(loaded, "product_id", "left").select(
        F.col("product_id").alias("dst_product"),
        "seq",
        F.when(F.col("price_then_found"), F.col("price_then")).otherwise(F.col("_loaded_price")).alias(
            "price_then"
        ),
    )
    return feed.join(found, ["dst_product", "seq"], "left")


FOLD_INPUT_COLS = [
    "stock_key",
    "role",
    "seq",
    "op",
    "src_order",
    "src_product",
    "dst_order",
    "dst_product",
    "sets_product",
    "sets_quantity",
    "quantity",
    "sets_unit_price",
    "unit_price",
    "sets_stock",
    "qty_on_hand",
    "price_then",
    "dst_order_known",
    "src_product_known",
    "dst_product_known",
    "src_line_found",
    "src_line_qty",
    "src_line_price",
    "dst_line_found",
    "dst_line_qty",
    "dst_line_price",
    "src_stock0",
    "dst_stock0",
]


def fold_input(store, feed: DataFrame, groups: DataFrame | None, chunk_width: int) -> DataFrame:
    """Every applicable change with what the fold needs from the store.

    With ``groups``, each change is keyed by the linked group of its product
    (``role`` local). Without, see :func:`exchange_rows`.
    """
    f = _with_prices(feed, store.product, chunk_width)
    orders = store.orders.select(F.col("order_id").alias("dst_order"), F.lit(True).alias("dst_order_known"))
    prod = store.product.select("product_id", "qty_on_hand")
    src_p = prod.select(
        F.col("product_id").alias("src_product"),
        F.lit(True).alias("src_product_known"),
        F.col("qty_on_hand").alias("src_stock0"),
    )
    dst_p = prod.select(
        F.col("product_id").alias("dst_product"),
        F.lit(True).alias("dst_product_known"),
        F.col("qty_on_hand").alias("dst_stock0"),
    )
    # Only orders that changes name can have lines that they name; the others aren't sent to the joins by line.
    named = f.select(F.col("src_order").alias("order_id")).unionByName(f.select(F.col("dst_order").alias("order_id"))).distinct()
    lines = store.order_line.select("order_id", "product_id", "quantity", "unit_price").join(named, "order_id", "left_semi")
    src_l = lines.select(
        F.col("order_id").alias("src_order"),
        F.col("product_id").alias("src_product"),
        F.lit(True).alias("src_line_found"),
        F.col("quantity").alias("src_line_qty"),
        F.col("unit_price").alias("src_line_price"),
    )
    dst_l = lines.select(
        F.col("order_id").alias("dst_order"),
        F.col("product_id").alias("dst_product"),
        F.lit(True).alias("dst_line_found"),
        F.col("quantity").alias("dst_line_qty"),
        F.col("unit_price").alias("dst_line_price"),
    )
    if groups is None:
        g = store.product.select(F.col("product_id").alias("src_product"), F.lit(None).cast("bigint").alias("group_id")).limit(0)
    else:
        g = groups.select(F.col("product_id").alias("src_product"), F.col("group_id"))
    # Deletes and product updates have no resulting line; their dst key repeats
    # the src key (ignored by the fold), so that no id column holds NULL and
    # ids reach pandas as exact integers.
    f = f.select(
        *[c for c in f.columns if c not in ("src_order", "dst_order", "dst_product")],
        F.coalesce("src_order", F.lit(0).cast("bigint")).alias("src_order"),
        F.coalesce("dst_order", "src_order", F.lit(0).cast("bigint")).alias("dst_order"),
        F.coalesce("dst_product", "src_product").alias("dst_product"),
    )
    joined = (
        f.join(orders, "dst_order", "left")
        .join(src_p, "src_product", "left")
        .join(dst_p, "dst_product", "left")
        .join(src_l, ["src_order", "src_product"], "left")
        .join(dst_l, ["dst_order", "dst_product"], "left")
        .join(g, "src_product", "left")
    )
    flags = ["dst_order_known", "src_product_known", "dst_product_known", "src_line_found", "dst_line_found"]
    for c in flags:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return (
        joined.withColumn("stock_key", F.coalesce("group_id", "src_product"))
        .withColumn("role", F.lit("local"))
        .select(*FOLD_INPUT_COLS)
    )


def _cross() -> F.Column:
    return (
        (F.col("op") == "line_update")
        & F.col("sets_product")
        & (F.col("dst_product") != F.col("src_product"))
        & F.col("dst_product_known")
        & F.col("dst_order_known")
    )


def exchange_rows(inp: DataFrame) -> DataFrame:
    """Key every change by its own product; a move between products appears twice.

    A line update that moves a line to another known product and order is a
    *cross* change: its ``out`` row is folded with the old product (does the
    line exist, with what quantity and price; give the stock back if
    accepted) and its ``in`` row with the new product (is the new key free,
    is there stock; take it if accepted). Every other change is ``local`` to
    its product.
    """
    roles = F.when(_cross(), F.array(F.lit("out"), F.lit("in"))).otherwise(F.array(F.lit("local")))
    return (
        inp.drop("role", "stock_key")
        .withColumn("role", F.explode(roles))
        .withColumn(
            "stock_key", F.when(F.col("role") == "in", F.col("dst_product")).otherwise(F.col("src_product"))
        )
        .select(*FOLD_INPUT_COLS)
    )


# ---------------------------------------------------------------- fold

FOLD_OUTPUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("stock_product", T.LongType()),
        T.StructField("stock_after", T.IntegerType()),
        T.StructField("src_order", T.LongType()),
        T.StructField("src_product", T.LongType()),
        T.StructField("dst_order", T.LongType()),
        T.StructField("dst_product", T.LongType()),
        T.StructField("old_quantity", T.IntegerType()),
        T.StructField("old_unit_price", S.PRICE),
        T.StructField("new_quantity", T.IntegerType()),
        T.StructField("new_unit_price", S.PRICE),
        T.StructField("movement", T.StringType()),
        T.StructField("moved", T.IntegerType()),
        T.StructField("src_stock_before", T.IntegerType()),
        T.StructField("src_stock_after", T.IntegerType()),
        T.StructField("dst_stock_before", T.IntegerType()),
        T.StructField("dst_stock_after", T.IntegerType()),
    ]
)


FOLD_OUTPUT_EXT = T.StructType(
    FOLD_OUTPUT.fields
    + [
        T.StructField("role", T.StringType()),
        T.StructField("src_found", T.BooleanType()),
        T.StructField("stock_key", T.LongType()),
        T.StructField("segment", T.LongType()),
    ]
)


def make_fold(mode: str = PRODUCT_ONLY):
    """The fold over one partition of changes sorted by (stock_key, segment, seq).

    The function receives the partition as a stream of Arrow batches and
    keeps state only for the current stock key and segment (the lines and stock figures
    its changes touched), so memory stays bounded by one group's touched
    lines however large the group. ``mode`` picks how updated lines are
    priced: ``product_only`` reprices only when the product changes and the
    quantity does not; ``any_change`` reprices when either changes.
    """
    if mode not in (PRODUCT_ONLY, ANY_CHANGE):
        raise ValueError(f"unknown pricing mode {mode!r}")
    reprice_any = mode == ANY_CHANGE
    out_columns = FOLD_OUTPUT_EXT.fieldNames()
    int32_cols = (
        "stock_after",
        "old_quantity",
        "new_quantity",
        "moved",
        "src_stock_before",
        "src_stock_after",
        "dst_stock_before",
        "dst_stock_after",
    )
    int64_cols = ("seq", "stock_product", "src_order", "src_product", "dst_order", "dst_product", "stock_key", "segment")

    # Everything the fold uses is defined in here, so it travels to the
    # Python workers with the function; the workers need only pandas.
    def ints(series):
        """Column values as Python ints, with missing values as None."""
        return [None if v is None or v != v else int(v) for v in series.tolist()]

    def values(series):
        return [None if v is None or (isinstance(v, float) and v != v) else v for v in series.tolist()]

    def fold_partition(batches):
        key = object()
        lines: dict = {}
        stock: dict = {}
        for pdf in batches:
            n = len(pdf)
            c = {name: ints(pdf[name]) for name in (
                "stock_key", "segment", "seq", "src_order", "src_product", "dst_order", "dst_product",
                "quantity", "qty_on_hand", "src_line_qty", "dst_line_qty", "src_stock0", "dst_stock0",
                "g_qty",
            )}
            for name in (
                "op", "role", "price_then", "unit_price", "src_line_price", "dst_line_price", "g_price",
                "g_reason",
            ):
                c[name] = values(pdf[name])
            for name in (
                "sets_product", "sets_quantity", "sets_unit_price", "sets_stock", "dst_order_known",
                "src_product_known", "dst_product_known", "src_line_found", "dst_line_found", "g_found",
                "g_acc",
            ):
                c[name] = [bool(v) for v in pdf[name].tolist()]
            out = {name: [] for name in out_columns}
            for i in range(n):
                if (c["stock_key"][i], c["segment"][i]) != key:
                    key = c["stock_key"][i], c["segment"][i]
                    lines, stock = {}, {}
                op = c["op"][i]
                sp, dp = c["src_product"][i], c["dst_product"][i]
                src = (c["src_order"][i], sp)
                dst = (c["dst_order"][i], dp)
                sp_known, dp_known = c["src_product_known"][i], c["dst_product_known"][i]
                stored = {}
                if c["src_line_found"][i]:
                    stored[src] = (c["src_line_qty"][i], c["src_line_price"][i])
                if c["dst_line_found"][i]:
                    stored[dst] = (c["dst_line_qty"][i], c["dst_line_price"][i])
                opening = {}
                if dp_known:
                    opening[dp] = c["dst_stock0"][i]
                if sp_known:
                    opening[sp] = c["src_stock0"][i]

                def line(k):
                    return lines[k] if k in lines else stored.get(k)

                def get_stock(p):
                    return stock[p] if p in stock else opening.get(p)

                status, reason = "accepted", None
                old_q = old_price = new_q = new_price = None
                movement = moved = None
                # What a product update finds doesn't matter to it, and may lie in another segment.
                src_before = get_stock(sp) if sp_known and op != "product_update" else None
                dst_before = get_stock(dp) if dp_known else None
                stock_product = sp
                role = c["role"][i]
                src_found = None

                if role == "out":
                    # The moved line's old product: report the line as found
                    # here, and apply the move if the new product accepted it.
                    cur = line(src)
                    src_found = cur is not None
                    if cur is None:
                        status, reason = "rejected", "no_match"
                    else:
                        old_q, old_price = cur
                        if c["g_acc"][i]:
                            lines[src] = None
                            s1 = get_stock(sp)
                            stock[sp] = None if s1 is None else s1 + old_q
                        else:
                            status, reason = "rejected", c["g_reason"][i]
                elif role == "in":
                    # The moved line's new product: decide, given the line as
                    # the old product reported it.
                    stock_product = dp
                    if not c["g_found"][i]:
                        status, reason = "rejected", "no_match"
                    elif line(dst) is not None:
                        status, reason = "rejected", "duplicate_key"
                    else:
                        old_q, old_price = c["g_qty"][i], c["g_price"][i]
                        given_q = c["quantity"][i]
                        if c["sets_quantity"][i]:
                            written_q = 1 if given_q is None else given_q
                        else:
                            written_q = old_q
                        movement, moved = "transfer", written_q
                        s2 = get_stock(dp)
                        if s2 is None or written_q > s2:
                            status, reason = "rejected", "insufficient_stock"
                        else:
                            stock[dp] = s2 - written_q
                            if reprice_any:
                                reprice = True
                            else:
                                reprice = (not c["sets_quantity"][i]) or given_q is None or given_q == old_q
                            if reprice:
                                price = c["price_then"][i]
                            elif c["sets_unit_price"][i]:
                                price = c["unit_price"][i]
                            else:
                                price = old_price
                            new_q, new_price = written_q, price
                            lines[dst] = (new_q, new_price)
                elif op == "product_update":
                    if not sp_known:
                        status, reason = "rejected", "no_match"
                    elif c["sets_stock"][i]:
                        stock[sp] = c["qty_on_hand"][i]
                        movement = "reset"
                elif op == "line_insert":
                    q = c["quantity"][i]
                    q = 1 if q is None else q
                    if not c["dst_order_known"][i]:
                        status, reason = "rejected", "unknown_order"
                    elif not sp_known:
                        status, reason = "rejected", "unknown_product"
                    elif line(src) is not None:
                        status, reason = "rejected", "duplicate_key"
                    else:
                        movement, moved = "reserve", q
                        s = get_stock(sp)
                        if s is None or q > s:
                            status, reason = "rejected", "insufficient_stock"
                        else:
                            stock[sp] = s - q
                            new_q, new_price = q, c["price_then"][i]
                            lines[src] = (new_q, new_price)
                elif op == "line_update":
                    cur = line(src)
                    if cur is None:
                        status, reason = "rejected", "no_match"
                    elif not c["dst_order_known"][i]:
                        status, reason = "rejected", "unknown_order"
                    elif not dp_known:
                        status, reason = "rejected", "unknown_product"
                    elif dst != src and line(dst) is not None:
                        status, reason = "rejected", "duplicate_key"
                    else:
                        old_q, old_price = cur
                        given_q = c["quantity"][i]
                        if c["sets_quantity"][i]:
                            written_q = 1 if given_q is None else given_q
                        else:
                            written_q = old_q
                        product_changes = c["sets_product"][i] and dp != sp
                        qty_changes = written_q != old_q
                        if product_changes:
                            movement, moved = "transfer", written_q
                            s2 = get_stock(dp)
                            if s2 is None or written_q > s2:
                                status, reason = "rejected", "insufficient_stock"
                            else:
                                stock[dp] = s2 - written_q
                                s1 = get_stock(sp)
                                stock[sp] = None if s1 is None else s1 + old_q
                        elif qty_changes:
                            movement, moved = "adjust", written_q - old_q
                            s = get_stock(sp)
                            if s is None or moved > s:
                                status, reason = "rejected", "insufficient_stock"
                            else:
                                stock[sp] = s - moved
                        if status == "accepted":
                            if reprice_any:
                                reprice = product_changes or qty_changes
                            else:
                                kept = (not c["sets_quantity"][i]) or given_q is None or given_q == old_q
                                reprice = product_changes and kept
                            if reprice:
                                price = c["price_then"][i]
                            elif c["sets_unit_price"][i]:
                                price = c["unit_price"][i]
                            else:
                                price = old_price
                            new_q, new_price = written_q, price
                            if dst != src:
                                lines[src] = None
                            lines[dst] = (new_q, new_price)
                            if c["sets_product"][i]:
                                stock_product = dp
                elif op == "line_delete":
                    cur = line(src)
                    if cur is None:
                        status, reason = "rejected", "no_match"
                    else:
                        old_q, old_price = cur
                        movement, moved = "release", old_q
                        s = get_stock(sp)
                        stock[sp] = None if s is None else s + old_q
                        lines[src] = None

                if old_q is None and role == "local" and op in ("line_update", "line_delete"):
                    cur = line(src)
                    if cur is not None:
                        old_q, old_price = cur
                has_dst = op in ("line_insert", "line_update")
                # The new product's stock is reported for a move only when the
                # move got as far as the stock test; a move refused earlier may
                # be folded with the old product alone.
                dst_seen = has_dst and dp_known and (
                    dp == sp or status == "accepted" or reason == "insufficient_stock"
                )
                known = (stock_product == sp and sp_known) or (stock_product == dp and dp_known)
                row = (
                    c["seq"][i],
                    op,
                    status,
                    reason,
                    stock_product,
                    get_stock(stock_product) if known else None,
                    src[0] if op != "product_update" else None,
                    sp,
                    dst[0] if has_dst else None,
                    dp if has_dst else None,
                    old_q,
                    old_price,
                    new_q,
                    new_price,
                    movement,
                    moved,
                    src_before,
                    get_stock(sp) if sp_known else None,
                    dst_before if dst_seen else None,
                    get_stock(dp) if dst_seen else None,
                    role,
                    src_found,
                    *key,
                )
                for name, v in zip(out_columns, row):
                    out[name].append(v)
            frame = {}
            for name in out_columns:
                if name in int32_cols:
                    frame[name] = pd.array(out[name], dtype="Int32")
                elif name in int64_cols:
                    frame[name] = pd.array(out[name], dtype="Int64")
                else:
                    frame[name] = out[name]
            yield pd.DataFrame(frame, columns=out_columns)

    return fold_partition


# ---------------------------------------------------------------- batch


@dataclass(frozen=True)
class BatchResult:
    """What applying a batch produces.

    ``ledger`` has one row per applicable change (see FOLD_OUTPUT) plus
    ``ts``; ``quarantined`` holds the changes set aside before the fold;
    ``feed`` the applicable changes; ``deduped`` one row per seq.
    """

    ledger: DataFrame
    quarantined: DataFrame
    feed: DataFrame
    deduped: DataFrame


# Changes that are folded together, one after the other.
UNIT = ["stock_key", "segment"]
FIRST_SEGMENT = -(1 << 63)
# A product with more changes than this is cut where its stock is set directly.
SEGMENT_CHANGES = 50_000


def _fold(rows: DataFrame, mode: str) -> DataFrame:
    return (
        rows.select(*FOLD_INPUT_COLS, "segment", *FACT_COLS)
        .repartition(*UNIT)
        .sortWithinPartitions(*UNIT, "seq")
        .mapInPandas(make_fold(mode), FOLD_OUTPUT_EXT)
    )


def run_fold_grouped(store, feed: DataFrame, mode: str = PRODUCT_ONLY, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """The ledger, folding each group of linked products in one pass.

    Exact and simple, but a group joined by many line moves is one task.
    """
    groups = stage(linked_product_groups(feed), "product_groups")
    inp = fold_input(store, feed, groups, chunk_width).withColumn("segment", F.lit(FIRST_SEGMENT))
    for c, t in (("g_found", "boolean"), ("g_qty", "int"), ("g_price", S.PRICE), ("g_acc", "boolean"), ("g_reason", "string")):
        inp = inp.withColumn(c, F.lit(None).cast(t))
    ledger = _fold(inp, mode).select(*FOLD_OUTPUT.fieldNames())
    return ledger.join(feed.select("seq", "ts"), "seq", "left")


# What one end of a move hears from the other, and how a change is told apart from the others of its move.
FACT_COLS = ["g_found", "g_qty", "g_price", "g_acc", "g_reason"]
END = ["seq", "role"]


def _first_facts() -> list[F.Column]:
    """What the ends of moves assume before they heard anything: the stored line, and a move not accepted."""
    new_end = lambda c: F.when(F.col("role") == "in", F.col(c))
    return [
        new_end("src_line_found").alias("g_found"),
        new_end("src_line_qty").alias("g_qty"),
        new_end("src_line_price").alias("g_price"),
        F.when(F.col("role") == "out", F.lit(False)).alias("g_acc"),
        F.lit(None).cast("string").alias("g_reason"),
    ]


def _told(out: DataFrame) -> DataFrame:
    """What folded ends of moves tell the other end; one row for each end that hears something."""
    from_old, from_new = F.col("role") == "out", F.col("role") == "in"
    return out.where(from_old | from_new).select(
        "seq",
        F.when(from_old, "in").otherwise("out").alias("role"),
        F.struct(
            F.when(from_old, F.col("src_found")).alias("g_found"),
            F.when(from_old, F.col("old_quantity")).alias("g_qty"),
            F.when(from_old, F.col("old_unit_price")).alias("g_price"),
            F.when(from_new, F.col("status") == "accepted").alias("g_acc"),
            F.when(from_new, F.col("reason")).alias("g_reason"),
        ).alias("told"),
    )


def _after_hearing(assumed: DataFrame, told: DataFrame) -> DataFrame:
    """The facts that each end of a move knows now; ``news`` marks ends that assumed something else."""
    new = F.col("told").isNotNull() & ~F.struct(*FACT_COLS).eqNullSafe(F.col("told"))
    return assumed.drop("news").join(told, END, "left").select(
        *END, *UNIT, *(F.when(new, F.col(f"told.{c}")).otherwise(F.col(c)).alias(c) for c in FACT_COLS), new.alias("news")
    )


def _differences(a: DataFrame, b: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keys whose values differ between two tables of facts."""
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return a.alias("a").join(b.alias("b"), keys, "full").where(~same).select(*keys)


def in_segments(rows: DataFrame, most_changes: int, chunk_width: int) -> tuple[DataFrame, bool]:
    """Add ``segment`` to fold rows, and say whether any product has several; ``parted`` marks the rows of those that have.

    A product with more than ``most_changes`` changes is cut at direct stock
    settings, at the first in each stretch of its seq range that holds about so
    many. A segment is named by the seq it begins with.
    """
    busy = rows.groupBy("stock_key").agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"))
    busy = busy.where(F.col("n") > most_changes)
    stretch = F.greatest(F.lit(1), F.floor((F.col("high") - F.col("low")) / F.ceil(F.col("n") / most_changes)))
    resets = rows.where((F.col("op") == "product_update") & F.col("sets_stock") & F.col("src_product_known"))
    cuts = (
        resets.join(busy, "stock_key")
        .groupBy("stock_key", F.floor((F.col("seq") - F.col("low")) / stretch))
        .agg(F.min("seq").alias("cut"))
        # The setting itself belongs to the segment that it begins.
        .select("stock_key", (F.col("cut") - 1).alias("seq"), "cut")
    )
    cuts = stage(cuts, "segments")
    whole = {"segment": F.lit(FIRST_SEGMENT), "parted": F.lit(False)}
    if cuts.isEmpty():
        return rows.withColumns(whole), False
    # Few products can have so many changes, so their ids fit into every task.
    parted = F.broadcast(cuts.select("stock_key").distinct())
    placed = asof_before(rows.join(parted, "stock_key", "left_semi"), cuts, "stock_key", "seq", "cut", "segment", chunk_width)
    placed = placed.drop("segment_found").withColumns({"segment": F.coalesce("segment", F.lit(FIRST_SEGMENT)), "parted": F.lit(True)})
    return rows.join(parted, "stock_key", "left_anti").withColumns(whole).unionByName(stage(placed, "fold_rows")), True


LINE_COLS = ["found", "qty", "price"]


def _touched_lines(rows: DataFrame) -> DataFrame:
    """The lines (stock_key, segment, order_id) that each segment's changes name."""
    own = lambda end: F.col(f"{end}_product") == F.col("stock_key")
    return (
        rows.where(own("src")).select(*UNIT, F.col("src_order").alias("order_id"))
        .unionByName(rows.where(own("dst")).select(*UNIT, F.col("dst_order").alias("order_id")))
        .distinct()
    )


def _lines_left(out: DataFrame) -> DataFrame:
    """What each folded segment leaves of the lines it changes: (stock_key, segment, order_id, line)."""
    done = out.where(F.col("status") == "accepted")
    leaves = (F.col("op") == "line_delete") | (F.col("role") == "out") | (
        (F.col("role") == "local") & (F.col("op") == "line_update") & (F.col("src_order") != F.col("dst_order"))
    )
    written = done.where(F.col("op").isin("line_insert", "line_update") & (F.col("role") != "out")).select(
        *UNIT, F.col("dst_order").alias("order_id"), "seq",
        F.struct(F.lit(True).alias("found"), F.col("new_quantity").alias("qty"), F.col("new_unit_price").alias("price")).alias("line"),
    )
    removed = done.where(leaves).select(
        *UNIT, F.col("src_order").alias("order_id"), "seq",
        F.struct(F.lit(False).alias("found"), F.lit(None).cast("int").alias("qty"), F.lit(None).cast(S.PRICE).alias("price")).alias("line"),
    )
    return written.unionByName(removed).groupBy(*UNIT, "order_id").agg(F.max_by("line", "seq").alias("line"))


def _line_facts(touched: DataFrame, left: DataFrame) -> DataFrame:
    """What each segment finds of lines that earlier segments of its product changed.

    One row (stock_key, segment, order_id, found, qty, price) for each such line that the segment touches.
    """
    earlier = Window.partitionBy("stock_key", "order_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (
        touched.join(left, [*UNIT, "order_id"], "left")
        .withColumn("line", F.last("line", ignorenulls=True).over(earlier))
        .where(F.col("line").isNotNull())
        .select(*UNIT, "order_id", "line.*")
    )


def _with_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the stored lines that rows carry by what earlier segments left of them."""
    for end in ("src", "dst"):
        left = lines.select(*UNIT, F.col("order_id").alias(f"{end}_order"), F.struct(*LINE_COLS).alias("_line"))
        rows = rows.join(left, [*UNIT, f"{end}_order"], "left")
        changed = F.col("_line").isNotNull()
        rows = rows.withColumns(
            {f"{end}_line_{c}": F.when(changed, F.col(f"_line.{c}")).otherwise(F.col(f"{end}_line_{c}")) for c in LINE_COLS}
        ).drop("_line")
    return rows


def _last_results(folds: list[DataFrame]) -> DataFrame:
    """One ledger row per change from its last fold: local rows as they are, moves from the rows of both ends."""
    cols = FOLD_OUTPUT.fieldNames()
    every = reduce(DataFrame.unionByName, (f.withColumn("fold", F.lit(n)) for n, f in enumerate(folds)))
    last = lambda role: F.max_by(F.struct(*cols), F.when(F.col("role") == role, F.col("fold"))).alias(role)
    # Dealt by seq beforehand, a change's few rows are sent once and as they are.
    changes = every.repartition("seq").groupBy("seq").agg(last("local"), last("out"), last("in"))
    of_old_end = ["old_quantity", "old_unit_price", "src_stock_before", "src_stock_after"]
    if_refused = ["stock_product", "stock_after"]

    def moved(c: str) -> F.Column:
        if c in if_refused:
            return F.when(F.col("in.status") == "accepted", F.col(f"in.{c}")).otherwise(F.col(f"out.{c}"))
        return F.col(f"out.{c}" if c in of_old_end else f"in.{c}")

    local = F.col("local").isNotNull()
    return changes.select("seq", *(F.when(local, F.col(f"local.{c}")).otherwise(moved(c)).alias(c) for c in cols if c != "seq"))


def run_fold(
    store,
    feed: DataFrame,
    mode: str = PRODUCT_ONLY,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    segment_changes: int = SEGMENT_CHANGES,
) -> DataFrame:
    """The ledger: one row per applicable change, as if applied one by one in seq order.

    Every product is folded on its own, a busy one in segments
    (:func:`in_segments`). Two kinds of facts come from other folds:

    * A move between products is folded at both ends. The old end tells the
      new one whether the line exists, its quantity and price; the new end
      tells the old one whether it accepted, or why not.
    * A segment learns from earlier ones of its product what they left of the
      lines it touches.

    Each fold uses what the others reported in the previous round. Rounds
    repeat until the reported facts equal the assumed ones. A round folds only
    those again that heard something new, and writes only their results, so late
    rounds are as small as what is still open. Facts depend only on earlier
    changes, so a consistent round is the one-by-one result. The first round assumes
    the stored lines and no accepted move. Each round settles at least the
    earliest fact that was still open, so the rounds end on their own.
    """
    rows = stage(exchange_rows(fold_input(store, feed, None, chunk_width)), "fold_rows")
    rows, several = in_segments(rows, segment_changes, chunk_width)
    assumed = rows.where(F.col("role") != "local").select(*END, *UNIT, *_first_facts(), F.lit(False).alias("news"))
    if several:
        touched = stage(_touched_lines(rows.where("parted")), "touched_lines")
        parted = F.broadcast(touched.select("stock_key").distinct())
    left = lines = redo = None
    folds = [stage(_fold(rows.select("*", *_first_facts()), mode), "fold_round")]
    while True:
        assumed = stage(_after_hearing(assumed, _told(folds[-1])), "move_facts")
        news = assumed.where("news").select(*UNIT)
        if several:
            fresh = _lines_left(folds[-1].join(parted, "stock_key", "left_semi"))
            left = stage(fresh if left is None else left.join(redo, UNIT, "left_anti").unionByName(fresh), "lines_left")
            found = stage(_line_facts(touched, left), "line_facts")
            known = found.limit(0) if lines is None else lines
            news = news.unionByName(_differences(found, known, [*UNIT, "order_id"], LINE_COLS).select(*UNIT))
            lines = found
        redo = stage(news.distinct(), "refold_keys")
        if redo.isEmpty():
            return _last_results(folds).join(feed.select("seq", "ts"), "seq", "left")
        again = rows.join(redo, UNIT, "left_semi")
        if several:
            again = again.where(~F.col("parted")).unionByName(_with_lines(again.where("parted"), lines))
        local = F.col("role") == "local"
        moves = again.where(~local).join(assumed.select(*END, *FACT_COLS), END, "left")
        again = again.where(local).select("*", *_first_facts()).unionByName(moves)
        folds.append(stage(_fold(again, mode), "fold_round"))
