"""Schema migration and the backfills that run after a load.

Order of the nightly backfill: migrate the schema, price unpriced lines
from their product, total every order from its lines, then rebuild the
stored customer purchases report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow import schemas as S
from retailflow.sources.store import Store

DROPPED_CUSTOMER_COLUMNS = ("phone",)
DROPPED_ORDER_COLUMNS = ("status",)


def with_line_total(lines: DataFrame) -> DataFrame:
    """``line_total`` = quantity × unit_price, exact; NULL if either is NULL.

    The total is derived, never stored on its own, so it is recomputed from
    the two columns whenever lines are read.
    """
    total = (F.col("quantity").cast(S.TOTAL) * F.col("unit_price").cast(S.TOTAL)).cast(S.TOTAL)
    return lines.withColumn("line_total", total)


def migrate(store: Store) -> Store:
    """Bring a loaded store to the current schema; repeating it changes nothing.

    Adds ``unit_price`` and the derived ``line_total`` to order lines and
    ``order_total`` to orders where missing, keeping existing values, and
    drops the customer phone and the order status where present.
    """
    lines = store.order_line
    if "unit_price" not in lines.columns:
        lines = lines.withColumn("unit_price", F.lit(None).cast(S.PRICE))
    lines = with_line_total(lines.select("order_id", "product_id", "quantity", "unit_price"))
    orders = store.orders
    if "order_total" not in orders.columns:
        orders = orders.withColumn("order_total", F.lit(None).cast(S.TOTAL))
    orders = orders.drop(*DROPPED_ORDER_COLUMNS)
    customer = store.customer.drop(*DROPPED_CUSTOMER_COLUMNS)
    return store.replace(order_line=lines, orders=orders, customer=customer)


def fill_unit_prices(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Unpriced lines take their product's current price; priced lines keep theirs."""
    prices = product.select("product_id", F.col("current_price").alias("_price"))
    return (
        lines.join(prices, "product_id", "left")
        .withColumn("unit_price", F.coalesce(F.col("unit_price"), F.col("_price")))
        .select("order_id", "product_id", "quantity", "unit_price")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order with lines, the exact sum of its non-NULL line totals (NULL if none)."""
    return lines.groupBy("order_id").agg(F.sum("line_total").cast(S.TOTAL).alias("order_total"))


def fill_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order's total becomes the sum of its line totals; no priced line gives NULL."""
    return (
        orders.drop("order_total")
        .join(order_totals(lines), "order_id", "left")
    )


def backfill(store: Store) -> Store:
    """Prices, then totals, then the stored purchases report, in that order.

    Returns the store with lazily computed tables; callers write it.
    """
    from retailflow.operators.reports import customer_purchases

    migrated = migrate(store)
    lines = with_line_total(fill_unit_prices(migrated.order_line, migrated.product))
    orders = fill_order_totals(migrated.orders, lines)
    priced = migrated.replace(order_line=lines, orders=orders)
    return priced.replace(customer_purchases=customer_purchases(priced))
