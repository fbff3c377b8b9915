"""New orders and customer edits, taken into a running store.

Both follow the same steps: refuse what can't be taken, with a reason; apply the rest; and
say which keys of totals and stored reports are touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow import schemas as S
from retailflow.operators import batch as BT
from retailflow.operators import changes as CH
from retailflow.session import stage
from retailflow.sources.store import Store

LAST_NAME_LENGTH = 32


def check_orders(store: Store, orders: DataFrame) -> DataFrame:
    """Add ``reason`` to new ``orders`` (order_id, customer_id, date_placed): NULL if they can be taken.

    ``duplicate_key``: the id is stored already, missing, or stands on an earlier row;
    ``unknown_customer``: a customer is named that the store doesn't have.
    """
    nth = F.row_number().over(Window.partitionBy("order_id").orderBy("customer_id", "date_placed"))
    stored = store.orders.select("order_id", F.lit(True).alias("_stored"))
    known = store.customer.select("customer_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("order_id").isNull() | F.col("_stored") | (F.col("_nth") > 1), "duplicate_key").when(
        F.col("customer_id").isNotNull() & F.col("_known").isNull(), "unknown_customer"
    )
    return (
        orders.withColumn("_nth", nth)
        .join(stored, "order_id", "left")
        .join(known, "customer_id", "left")
        .select("order_id", "customer_id", "date_placed", reason.alias("reason"))
    )


def insert_changes(lines: DataFrame, order: list[str]) -> DataFrame:
    """New ``lines`` (order_id, product_id, quantity, placed_at, ...) as change rows that insert them one by one.

    ``order`` names the columns that say which line comes first. Ranges of them are sorted
    apart from each other, and the rows numbered as they were written.
    """
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("seq", F.monotonically_increasing_id())
    given = {"seq", "order_id", "product_id", "quantity"}
    values = {"op": F.lit("line_insert"), "ts": F.col("placed_at")}
    return stage(
        placed.select(*(F.col(f.name) if f.name in given else values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.LINE_CHANGES.fields)),
        "new-lines",
    )


@dataclass(frozen=True)
class Intake:
    """``orders`` with their reasons, the line ledger, and the store with taken orders before and after its lines."""

    orders: DataFrame
    result: CH.BatchResult
    before: Store
    after: Store


def take_orders(store: Store, orders: DataFrame, lines: DataFrame, order: list[str]) -> Intake:
    """Take dated orders and their lines into a backfilled store.

    ``orders`` has (order_id, customer_id, date_placed), ``lines`` (order_id, product_id, quantity) and the
    columns of ``order``, in which lines take stock. Lines of refused orders are left out. Every other line is
    accepted or refused, and priced, like an inserted line of a change batch.
    """
    checked = stage(check_orders(store, orders), "new-orders")
    taken = checked.where("reason is null").drop("reason")
    added = taken.select("*", F.lit(None).cast("date").alias("date_shipped"), F.lit(None).cast(S.TOTAL).alias("order_total"))
    before = store.replace(orders=stage(store.orders.unionByName(added.select(*store.orders.columns)), "orders"))
    dated = lines.join(taken.select("order_id", F.col("date_placed").cast("timestamp_ntz").alias("placed_at")), "order_id")
    result = BT.apply_batch(before, insert_changes(dated, order))
    return Intake(checked, result, before, BT.store_after(before, result))


def taken_orders(intake: Intake, orders_after: DataFrame) -> DataFrame:
    """One row per new order: its reason or NULL, its lines accepted and refused, and its total."""
    accepted = F.col("status") == "accepted"
    counts = intake.result.ledger.groupBy(F.col("src_order").alias("order_id")).agg(
        F.count(F.when(accepted, 1)).alias("accepted_lines"), F.count(F.when(~accepted, 1)).alias("refused_lines")
    )
    totals = orders_after.select("order_id", "order_total")
    found = intake.orders.where("reason is null").join(counts, "order_id", "left").join(totals, "order_id", "left")
    refused = intake.orders.where("reason is not null")
    return found.unionByName(refused, allowMissingColumns=True).select(
        "order_id", "customer_id", "date_placed", "reason",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accepted_lines", "refused_lines")),
        F.col("order_total").cast(S.TOTAL).alias("order_total"),
    )


# ---------------------------------------------------------------- customers


def check_customer_entries(entries: DataFrame) -> DataFrame:
    """Add ``reason`` to ``entries`` (customer_id, last_name): NULL if they can be taken.

    Of several entries for one customer the first by name counts.
    """
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("last_name"))
    reason = F.when(F.col("customer_id").isNull(), "null_key").when(F.length("last_name") > LAST_NAME_LENGTH, "last_name_too_long")
    checked = entries.select("customer_id", "last_name", reason.alias("reason"))
    return checked.withColumn("reason", F.when(F.col("reason").isNull() & (nth > 1), "duplicate_key").otherwise(F.col("reason")))


def customers_after(customer: DataFrame, taken: DataFrame) -> DataFrame:
    """The customers with the last names of ``taken`` entries; unknown customers are added with nothing but a name."""
    new = taken.select("customer_id", F.struct(F.col("last_name").alias("name")).alias("_new"))
    joined = customer.join(new, "customer_id", "full")
    name = F.when(F.col("_new").isNotNull(), F.col("_new.name")).otherwise(F.col("last_name"))
    return joined.withColumn("last_name", name).select(*customer.columns)


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of customers that were added or whose last name changed, be it in case alone."""
    old = before.select("customer_id", F.struct("last_name").alias("_old"))
    changed = F.col("_old").isNull() | ~F.col("_old.last_name").eqNullSafe(F.col("last_name"))
    return after.join(old, "customer_id", "left").where(changed).select("customer_id")


def products_bought_by(store: Store, customers: DataFrame) -> DataFrame:
    """Ids of the products on any order of ``customers``."""
    orders = store.orders.join(customers, "customer_id", "left_semi").select("order_id")
    return store.order_line.join(orders, "order_id", "left_semi").select("product_id").distinct()
