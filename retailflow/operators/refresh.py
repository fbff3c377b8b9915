"""Keyed refresh of totals and stored reports after a change batch.

Only touched keys are recomputed: the inputs are semi-joined to the touched
keys before any aggregation, and the stored rows of those keys are replaced
(a keyed upsert: anti-join the old rows, union the fresh ones). The result
equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow import schemas as S
from retailflow.functions.asof import asof_before
from retailflow.operators.backfill import order_totals
from retailflow.operators.reports import customer_purchases, product_buyers
from retailflow.sources.store import Store

def _accepted():
    return F.col("status") == "accepted"
LINE_OPS = ("line_insert", "line_update", "line_delete")


def name_assignments(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Accepted product updates that assign a name: product_id, seq, name."""
    ups = ledger.where(_accepted() & (F.col("op") == "product_update")).select("seq")
    return (
        feed.join(ups, "seq", "left_semi")
        .where(F.col("sets_name"))
        .select(F.col("src_product").alias("product_id"), "seq", "name")
    )


def renames(product: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Name assignments that change the name: the name just before differs (NULL-safe).

    The name just before comes from an as-of lookup over earlier accepted
    assignments, else the loaded name. A change of case alone is a rename.
    """
    assigned = name_assignments(ledger, feed)
    before = asof_before(assigned, assigned, "product_id", "seq", "name", "_prev")
    loaded = product.select("product_id", F.col("name").alias("_loaded"))
    return (
        before.join(loaded, "product_id", "left")
        .withColumn("_old", F.when(F.col("_prev_found"), F.col("_prev")).otherwise(F.col("_loaded")))
        .where(~F.col("name").eqNullSafe(F.col("_old")))
        .select("product_id", "seq", "name")
    )


def renamed_products(product: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Products renamed by an accepted update, with the name of the last rename."""
    return (
        renames(product, ledger, feed)
        .groupBy("product_id")
        .agg(F.max_by(F.struct(F.col("name").alias("v")), "seq").alias("_n"))
        .select("product_id", F.col("_n.v").alias("product_name"))
    )


def affected_keys(store: Store, ledger: DataFrame, feed: DataFrame, lines_after: DataFrame) -> DataFrame:
    """(kind, id) of the orders, customers and products a batch touches.

    Orders: old and resulting order of every accepted line change.
    Customers: the customers of those orders, and the buyers (after the
    batch) of every renamed product. Products: old and resulting product of
    every accepted line change, and every product a name is assigned to.
    """
    acc = ledger.where(_accepted() & F.col("op").isin(*LINE_OPS))
    order_ids = (
        acc.select(F.col("src_order").alias("id"))
        .unionByName(acc.select(F.col("dst_order").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    renamed = renames(store.product, ledger, feed).select("product_id").distinct()
    named = name_assignments(ledger, feed).select(F.col("product_id").alias("id"))
    product_ids = (
        acc.select(F.col("src_product").alias("id"))
        .unionByName(acc.select(F.col("dst_product").alias("id")))
        .unionByName(named)
        .where(F.col("id").isNotNull())
        .distinct()
    )
    orders = store.orders.select("order_id", "customer_id")
    moved_customers = orders.join(order_ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi").select(
        F.col("customer_id").alias("id")
    )
    rename_buyers = (
        lines_after.select("order_id", "product_id")
        .join(renamed, "product_id", "left_semi")
        .join(orders, "order_id", "inner")
        .select(F.col("customer_id").alias("id"))
    )
    customer_ids = moved_customers.unionByName(rename_buyers).where(F.col("id").isNotNull()).distinct()
    return (
        order_ids.select(F.lit("order").alias("kind"), "id")
        .unionByName(customer_ids.select(F.lit("customer").alias("kind"), "id"))
        .unionByName(product_ids.select(F.lit("product").alias("kind"), "id"))
    )


def touched_keys(keys: DataFrame, kind: str, as_col: str) -> DataFrame:
    """The touched ids of one kind, in a column of the given name."""
    return keys.where(F.col("kind") == kind).select(F.col("id").alias(as_col))


def refresh_order_totals(orders: DataFrame, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Recompute the totals of touched orders from their lines; others keep theirs."""
    touched = touched_keys(keys, "order", "order_id")
    fresh = order_totals(lines.join(touched, "order_id", "left_semi")).withColumnRenamed(
        "order_total", "_fresh"
    )
    flagged = orders.join(touched.withColumn("_touched", F.lit(True)), "order_id", "left")
    return (
        flagged.join(fresh, "order_id", "left")
        .withColumn(
            "order_total",
            F.when(F.col("_touched"), F.col("_fresh")).otherwise(F.col("order_total")).cast(S.TOTAL),
        )
        .drop("_touched", "_fresh")
    )


def purchases_of(store: Store, customers: DataFrame) -> DataFrame:
    """The purchases report of some customers (customer_id) only."""
    return customer_purchases(
        store.replace(
            customer=store.customer.join(customers, "customer_id", "left_semi"),
            orders=store.orders.join(customers, "customer_id", "left_semi"),
        )
    )


def buyers_of(store: Store, products: DataFrame) -> DataFrame:
    """The buyers report of some products (product_id) only."""
    return product_buyers(
        store.replace(
            product=store.product.join(products, "product_id", "left_semi"),
            order_line=store.order_line.join(products, "product_id", "left_semi"),
        )
    )


def refresh_customer_purchases(after: Store, stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace or add the stored purchases rows of touched customers."""
    touched = touched_keys(keys, "customer", "customer_id")
    return stored.join(touched, "customer_id", "left_anti").unionByName(purchases_of(after, touched))


def refresh_product_buyers(after: Store, stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace or add the stored buyers rows of touched products, old and new."""
    touched = touched_keys(keys, "product", "product_id")
    return stored.join(touched, "product_id", "left_anti").unionByName(buyers_of(after, touched))


def propagate_renames(stored_buyers: DataFrame, renames: DataFrame) -> DataFrame:
    """Carry the last assigned names (NULL included) into a stored buyers report."""
    flagged = renames.select(
        "product_id", F.col("product_name").alias("_new"), F.lit(True).alias("_renamed")
    )
    return (
        stored_buyers.join(flagged, "product_id", "left")
        .withColumn(
            "product_name", F.when(F.col("_renamed"), F.col("_new")).otherwise(F.col("product_name"))
        )
        .drop("_new", "_renamed")
    )


def total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their line totals.

    A standing reconciliation check: after a load, a backfill or a change
    batch this list is empty. NULL totals compare as values (an order with
    no priced line must hold NULL).
    """
    sums = order_totals(lines).withColumnRenamed("order_total", "line_sum")
    return (
        orders.select("order_id", "customer_id", F.col("order_total").alias("stored_total"))
        .join(sums, "order_id", "left")
        .where(~F.col("stored_total").eqNullSafe(F.col("line_sum")))
    )
