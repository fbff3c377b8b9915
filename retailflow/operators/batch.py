"""Applying a change batch to a store, and the views of what it did.

:func:`apply_batch` runs the fold of :mod:`retailflow.operators.changes`
and derives the new store from its ledger with keyed aggregations: the last
accepted image of each touched line (``max_by`` over ``seq``), the last
stock figure, name and price of each touched product, the new price-log
rows, and refreshed totals and stored reports for touched keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow import schemas as S
from retailflow.functions.asof import DEFAULT_CHUNK_WIDTH, asof_before
from retailflow.operators import changes as CH
from retailflow.operators import refresh as RF
from retailflow.operators.backfill import with_line_total
from retailflow.session import stage
from retailflow.sources.layers import as_layer, put_over
from retailflow.sources.store import Store

# Tables a change batch rewrites; city and customer never change.
CHANGED_TABLES = (
    "order_line",
    "product",
    "orders",
    "price_change_log",
    "customer_purchases",
    "product_buyers",
)

# The key of each changed table; the price log has none, as it only grows.
TABLE_KEYS = {
    "order_line": ["order_id", "product_id"],
    "product": ["product_id"],
    "orders": ["order_id"],
    "customer_purchases": ["customer_id"],
    "product_buyers": ["product_id"],
}


def _accepted():
    return F.col("status") == "accepted"


def applied_changes(ledger: DataFrame) -> DataFrame:
    return ledger.where(_accepted())


def accepted_product_updates(product: DataFrame, feed: DataFrame) -> DataFrame:
    """Ledger rows (seq, op, status) of the product updates that apply: those whose product exists.

    Stock plays no part in that, so prices and names need no stock fold.
    """
    updates = feed.where(F.col("op") == "product_update").withColumnRenamed("src_product", "product_id")
    return updates.join(product.select("product_id"), "product_id", "left_semi").select(
        "seq", "op", F.lit("accepted").alias("status")
    )


# ---------------------------------------------------------------- lines


def line_events(ledger: DataFrame) -> DataFrame:
    """Per accepted line change, the keys it writes or removes."""
    acc = applied_changes(ledger)
    writes = acc.where(F.col("op").isin("line_insert", "line_update")).select(
        F.col("dst_order").alias("order_id"),
        F.col("dst_product").alias("product_id"),
        "seq",
        F.lit(True).alias("present"),
        F.col("new_quantity").alias("quantity"),
        F.col("new_unit_price").alias("unit_price"),
    )
    moved = (F.col("op") == "line_update") & (
        (F.col("src_order") != F.col("dst_order")) | (F.col("src_product") != F.col("dst_product"))
    )
    removes = acc.where((F.col("op") == "line_delete") | moved).select(
        F.col("src_order").alias("order_id"),
        F.col("src_product").alias("product_id"),
        "seq",
        F.lit(False).alias("present"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast(S.PRICE).alias("unit_price"),
    )
    return writes.unionByName(removes)


def changed_lines(ledger: DataFrame) -> DataFrame:
    """What accepted changes leave of each order line they touch; ``removed`` marks those that are gone."""
    last = (
        line_events(ledger)
        .groupBy("order_id", "product_id")
        .agg(F.max_by(F.struct("present", "quantity", "unit_price"), "seq").alias("_l"))
    )
    return with_line_total(
        last.select("order_id", "product_id", "_l.quantity", "_l.unit_price", (~F.col("_l.present")).alias("removed"))
    )


def lines_after(order_line: DataFrame, ledger: DataFrame) -> DataFrame:
    """The order lines once all accepted changes are applied, with line totals."""
    return _lines_with(order_line, changed_lines(ledger))


def _lines_with(order_line: DataFrame, changed: DataFrame) -> DataFrame:
    lines = with_line_total(order_line.select("order_id", "product_id", "quantity", "unit_price"))
    return put_over(lines, changed, TABLE_KEYS["order_line"])


# ---------------------------------------------------------------- products


def stock_events(ledger: DataFrame) -> DataFrame:
    """(product_id, seq, stock) for every stock figure an accepted change sets."""
    acc = applied_changes(ledger).where(F.col("movement").isNotNull())
    src = acc.select(F.col("src_product").alias("product_id"), "seq", F.col("src_stock_after").alias("stock"))
    dst = acc.where(F.col("movement") == "transfer").select(
        F.col("dst_product").alias("product_id"), "seq", F.col("dst_stock_after").alias("stock")
    )
    return src.unionByName(dst)


def product_assignments(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Accepted product updates with the values they assign."""
    ups = applied_changes(ledger).where(F.col("op") == "product_update").select("seq")
    return feed.join(ups, "seq", "left_semi").select(
        F.col("src_product").alias("product_id"),
        "seq",
        "ts",
        "sets_name",
        "name",
        "sets_price",
        "current_price",
        "sets_stock",
    )


def products_after(product: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Products with the last assigned name and price and the stock left by the batch."""
    assigned = product_assignments(ledger, feed)
    names = (
        assigned.where(F.col("sets_name"))
        .groupBy("product_id")
        .agg(F.max_by(F.struct(F.col("name").alias("v")), "seq").alias("_name"))
    )
    prices = (
        assigned.where(F.col("sets_price"))
        .groupBy("product_id")
        .agg(F.max_by(F.struct(F.col("current_price").alias("v")), "seq").alias("_price"))
    )
    stocks = (
        stock_events(ledger)
        .groupBy("product_id")
        .agg(F.max_by(F.struct(F.col("stock").alias("v")), "seq").alias("_stock"))
    )
    return (
        product.join(names, "product_id", "left")
        .join(prices, "product_id", "left")
        .join(stocks, "product_id", "left")
        .select(
            "product_id",
            F.when(F.col("_name").isNotNull(), F.col("_name.v")).otherwise(F.col("name")).alias("name"),
            F.when(F.col("_price").isNotNull(), F.col("_price.v"))
            .otherwise(F.col("current_price"))
            .cast(S.PRICE)
            .alias("current_price"),
            F.when(F.col("_stock").isNotNull(), F.col("_stock.v"))
            .otherwise(F.col("qty_on_hand"))
            .cast("int")
            .alias("qty_on_hand"),
        )
    )


def price_change_log(
    product: DataFrame, ledger: DataFrame, feed: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """New log rows: accepted price assignments that change a non-NULL price to another."""
    sets = product_assignments(ledger, feed).where(F.col("sets_price"))
    events = sets.select("product_id", "seq", F.col("current_price").alias("price"))
    before = asof_before(
        sets.select("product_id", "seq", "ts", F.col("current_price").alias("new_price")),
        events,
        "product_id",
        "seq",
        "price",
        "old_price",
        chunk_width,
    )
    loaded = product.select("product_id", F.col("current_price").alias("_loaded"))
    return (
        before.join(loaded, "product_id", "left")
        .withColumn(
            "old_price", F.when(F.col("old_price_found"), F.col("old_price")).otherwise(F.col("_loaded"))
        )
        .where(
            F.col("old_price").isNotNull()
            & F.col("new_price").isNotNull()
            & (F.col("old_price") != F.col("new_price"))
        )
        .select(
            F.col("seq").alias("log_id"),
            "product_id",
            F.col("old_price").cast(S.PRICE).alias("old_price"),
            F.col("new_price").cast(S.PRICE).alias("new_price"),
            F.col("ts").alias("changed_at"),
        )
    )


# ---------------------------------------------------------------- batch


def apply_batch(
    store: Store,
    changes: DataFrame,
    mode: str = CH.PRODUCT_ONLY,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> CH.BatchResult:
    """Run the fold over a change batch and return its ledger.

    ``store`` is a backfilled store. The ledger is written once under the
    shared checkpoint folder, so the fold runs once however many tables are
    derived from it (:func:`store_after` and the views below).
    """
    deduped = stage(CH.dedupe_changes(changes), "changes")
    quarantined = CH.quarantine_changes(deduped)
    feed = CH.change_feed(deduped)
    ledger = stage(CH.run_fold(store, feed, mode, chunk_width), "ledger")
    return CH.BatchResult(ledger=ledger, quarantined=quarantined, feed=feed, deduped=deduped)


def tables_after(store: Store, result: CH.BatchResult, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> tuple[Store, DataFrame]:
    """The store after the batch but for its stored reports, and the keys that the batch touches.

    ``price_change_log`` has only the batch's own rows, to append to the stored log.
    """
    ledger, feed = result.ledger, result.feed
    # The changed lines and the touched keys feed every later table; write them once.
    lines = _lines_with(store.order_line, stage(changed_lines(ledger), "changed-lines"))
    keys = stage(RF.affected_keys(store, ledger, feed, lines), "affected_keys")
    after = store.replace(
        order_line=lines,
        product=products_after(store.product, ledger, feed),
        orders=RF.refresh_order_totals(store.orders, lines, keys),
        price_change_log=price_change_log(store.product, ledger, feed, chunk_width),
    )
    return after, keys


def store_after(store: Store, result: CH.BatchResult, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> Store:
    """The store after the batch whose ledger is ``result.ledger``."""
    after, keys = tables_after(store, result, chunk_width)
    updates = {}
    if store.price_change_log is not None:
        updates["price_change_log"] = store.price_change_log.unionByName(after.price_change_log)
    if store.customer_purchases is not None:
        updates["customer_purchases"] = RF.refresh_customer_purchases(after, store.customer_purchases, keys)
    if store.product_buyers is not None:
        updates["product_buyers"] = RF.refresh_product_buyers(after, store.product_buyers, keys)
    return after.replace(**updates)


def changed_rows(store: Store, result: CH.BatchResult, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> dict[str, DataFrame]:
    """What the batch leaves of the rows it touches, as a layer for each changed table with a key.

    ``price_change_log`` has the batch's new entries. ``store`` must have its stored reports.
    """
    after, keys = tables_after(store, result, chunk_width)
    orders, customers, bought = (RF.touched_keys(keys, kind, f"{kind}_id") for kind in ("order", "customer", "product"))
    stocked, assigned = stock_events(result.ledger), product_assignments(result.ledger, result.feed)
    products = stocked.select("product_id").unionByName(assigned.select("product_id")).distinct()
    return {
        "order_line": changed_lines(result.ledger),
        "product": as_layer(products, after.product.join(products, "product_id", "left_semi")),
        "orders": as_layer(orders, after.orders.join(orders, "order_id", "left_semi")),
        "price_change_log": after.price_change_log,
        "customer_purchases": as_layer(customers, RF.purchases_of(after, customers)),
        "product_buyers": as_layer(bought, RF.buyers_of(after, bought)),
    }


# ---------------------------------------------------------------- views of the ledger


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """The ledger as reported: seq, op, status, reason, stock_after."""
    return ledger.select("seq", "op", "status", "reason", "stock_after")


def _passed_keys():
    return (F.col("status") == "accepted") | (F.col("reason") == "insufficient_stock")


def default_quantity(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Accepted inserts, and accepted updates that assign quantity, with the quantity written."""
    upd_q = feed.where(F.col("sets_quantity")).select("seq")
    acc = applied_changes(ledger)
    ins = acc.where(F.col("op") == "line_insert")
    upd = acc.where(F.col("op") == "line_update").join(upd_q, "seq", "left_semi")
    return ins.unionByName(upd).select(
        "seq",
        F.col("dst_order").alias("order_id"),
        F.col("dst_product").alias("product_id"),
        F.col("new_quantity").alias("quantity"),
    )


def price_new_lines(ledger: DataFrame) -> DataFrame:
    return applied_changes(ledger).where(F.col("op") == "line_insert").select(
        "seq",
        F.col("dst_order").alias("order_id"),
        F.col("dst_product").alias("product_id"),
        F.col("new_unit_price").alias("unit_price"),
    )


def reprice_lines(ledger: DataFrame) -> DataFrame:
    return applied_changes(ledger).where(F.col("op") == "line_update").select(
        "seq",
        F.col("dst_order").alias("order_id"),
        F.col("dst_product").alias("product_id"),
        F.col("new_unit_price").alias("unit_price"),
    )


def reserve_stock(ledger: DataFrame) -> DataFrame:
    """Inserts that passed the key checks, with stock before and after."""
    return ledger.where((F.col("op") == "line_insert") & _passed_keys()).select(
        "seq",
        F.col("src_product").alias("product_id"),
        F.col("moved").alias("quantity"),
        F.col("src_stock_before").alias("stock_before"),
        "status",
        F.col("src_stock_after").alias("stock_after"),
    )


def adjust_stock(ledger: DataFrame) -> DataFrame:
    """Updates that keep their product and change its quantity."""
    return ledger.where((F.col("movement") == "adjust") & _passed_keys()).select(
        "seq",
        F.col("src_product").alias("product_id"),
        F.col("moved").alias("diff"),
        F.col("src_stock_before").alias("stock_before"),
        "status",
        F.col("src_stock_after").alias("stock_after"),
    )


def transfer_stock(ledger: DataFrame) -> DataFrame:
    """Updates that move a line to another product."""
    return ledger.where((F.col("movement") == "transfer") & _passed_keys()).select(
        "seq",
        F.col("src_product").alias("old_product_id"),
        F.col("dst_product").alias("new_product_id"),
        F.col("moved").alias("need"),
        "status",
        F.col("src_stock_after").alias("old_stock_after"),
        F.col("dst_stock_after").alias("new_stock_after"),
    )


def release_stock(ledger: DataFrame) -> DataFrame:
    """Deletes of lines that existed, with the quantity given back."""
    return applied_changes(ledger).where(F.col("op") == "line_delete").select(
        "seq",
        F.col("src_order").alias("order_id"),
        F.col("src_product").alias("product_id"),
        F.col("old_quantity").alias("quantity"),
        F.col("src_stock_after").alias("stock_after"),
    )


def rejected_changes(deduped: DataFrame, quarantined: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every refused change: quarantined ones and those the fold rejected."""
    q = quarantined.join(deduped.select("seq", "ts"), "seq", "left").select("seq", "op", "reason", "ts")
    r = ledger.where(F.col("status") == "rejected").select("seq", "op", "reason", "ts")
    return q.unionByName(r)


def stock_movements(product: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per product moved or reset by accepted changes: opening, each movement, closing."""
    acc = applied_changes(ledger).where(F.col("movement").isNotNull())
    moved = F.col("moved").cast("bigint")
    src = acc.select(
        F.col("src_product").alias("product_id"),
        "seq",
        F.when(F.col("movement") == "reserve", moved).alias("reserved"),
        F.when(F.col("movement") == "adjust", moved).alias("adjusted"),
        F.lit(None).cast("bigint").alias("transferred_in"),
        F.when(F.col("movement") == "transfer", F.col("old_quantity").cast("bigint")).alias("returned"),
        F.when(F.col("movement") == "release", moved).alias("released"),
        F.when(F.col("movement") == "reset", F.lit(1).cast("bigint")).alias("resets"),
        F.col("src_stock_after").alias("stock"),
    )
    dst = acc.where(F.col("movement") == "transfer").select(
        F.col("dst_product").alias("product_id"),
        "seq",
        F.lit(None).cast("bigint").alias("reserved"),
        F.lit(None).cast("bigint").alias("adjusted"),
        moved.alias("transferred_in"),
        F.lit(None).cast("bigint").alias("returned"),
        F.lit(None).cast("bigint").alias("released"),
        F.lit(None).cast("bigint").alias("resets"),
        F.col("dst_stock_after").alias("stock"),
    )
    sums = ["reserved", "adjusted", "transferred_in", "returned", "released", "resets"]
    per = src.unionByName(dst).groupBy("product_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums],
        F.max_by("stock", "seq").alias("closing_stock"),
    )
    opening = product.select("product_id", F.col("qty_on_hand").alias("opening_stock"))
    return per.join(opening, "product_id", "left").select(
        "product_id", "opening_stock", *sums, F.col("closing_stock").cast("int").alias("closing_stock")
    )


def stock_below_zero(product_after: DataFrame, ledger: DataFrame) -> DataFrame:
    """Products left with negative stock, with the change that last set their stock.

    Stock only goes below zero through a direct reset to a negative figure
    or a negative quantity on a line; operators review these by hand.
    """
    last = stock_events(ledger).groupBy("product_id").agg(F.max("seq").alias("last_seq"))
    return (
        product_after.where(F.col("qty_on_hand") < 0)
        .join(last, "product_id", "left")
        .select("product_id", "name", "qty_on_hand", "last_seq")
    )


def daily_sales(deduped: DataFrame, quarantined: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day of the feed: changes accepted and refused, and what the accepted ones add to units and sales.

    A changed line adds what it is now less what it was; a line without a total counts as 0.
    """
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    total = lambda end: F.coalesce((F.col(f"{end}_quantity") * F.col(f"{end}_unit_price")).cast(S.TOTAL), F.lit(0).cast(S.TOTAL))
    accepted = applied_changes(ledger).select(
        "ts", F.lit(1).alias("accepted"), F.lit(0).alias("refused"),
        (number("new_quantity") - number("old_quantity")).alias("units"), (total("new") - total("old")).cast(S.TOTAL).alias("sales"),
    )
    refused = rejected_changes(deduped, quarantined, ledger).select(
        "ts", F.lit(0).alias("accepted"), F.lit(1).alias("refused"), F.lit(0).cast("bigint").alias("units"), F.lit(0).cast(S.TOTAL).alias("sales")
    )
    return accepted.unionByName(refused).groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("accepted").alias("accepted"), F.sum("refused").alias("refused"), F.sum("units").alias("units_change"),
        F.sum("sales").cast("decimal(38,2)").alias("sales_change"),
    )


def unmet_demand(product_after: DataFrame, ledger: DataFrame) -> DataFrame:
    """Products that were short of stock: changes refused for it, the units they asked for, and the stock left."""
    short = ledger.where(F.col("reason") == "insufficient_stock")
    wanted = F.when(F.col("movement") == "transfer", F.col("dst_product")).otherwise(F.col("src_product"))
    per_product = short.groupBy(wanted.alias("product_id")).agg(
        F.count("*").alias("refused_changes"), F.sum(F.col("moved").cast("bigint")).alias("refused_units")
    )
    return per_product.join(product_after, "product_id", "left").select("product_id", "name", "refused_changes", "refused_units", "qty_on_hand")
