"""Bulk load: clean, type, check and normalise the four load files.

Each file is classified once: every distinct raw row gets a ``reason``
(NULL when it loads) and ``copies``, the number of identical raw rows it
stands for. The build functions keep the loaded rows; the checks in
:mod:`retailflow.operators.integrity` list the others.

Scale notes. Identical rows are collapsed with a hash aggregation, which
combines map-side, so a row repeated a billion times costs one row after
the first stage. The row kept for a repeated id is the minimum of the
row's columns, found by ``min(struct(...))`` (NULL lowest, text by code
point), again an aggregation with partial combine, so a hot id never
lands whole in one task. The unit file is counted into (order, product)
pairs before it is joined to orders and products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow import schemas as S
from retailflow.functions import cleaning as C

CUSTOMER_COMPARE = [
    "first_name",
    "last_name",
    "city",
    "state",
    "zip",
    "street1",
    "street2",
    "email",
    "birth_date",
]
PRODUCT_COMPARE = ["name", "current_price", "qty_on_hand"]


def _distinct_with_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def _first_row_flag(distinct: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Add ``is_first``: the row is the smallest distinct row of its key."""
    row = F.struct(*[F.col(c) for c in compare])
    smallest = F.min(row).over(Window.partitionBy(key))
    return distinct.withColumn("is_first", F.col(key).isNotNull() & row.eqNullSafe(smallest))


def customer_domain_failures(rows: DataFrame) -> DataFrame:
    """Array column ``failures`` of (column_name, value) the row's values break."""
    checks = [
        F.when(C.too_long(F.col(c), limit), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, limit in S.CUSTOMER_LIMITS.items()
    ]
    checks.append(
        F.when(~C.zip_valid(F.col("zip")), F.struct(F.lit("zip").alias("column_name"), F.col("zip").alias("value")))
    )
    return rows.withColumn("failures", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def product_domain_failures(rows: DataFrame) -> DataFrame:
    checks = [
        F.when(
            C.too_long(F.col("name"), S.PRODUCT_NAME_LIMIT),
            F.struct(F.lit("name").alias("column_name"), F.col("name").alias("value")),
        ),
        F.when(
            ~C.price_valid(F.col("current_price")),
            F.struct(
                F.lit("current_price").alias("column_name"),
                F.col("current_price").alias("value"),
            ),
        ),
    ]
    return rows.withColumn("failures", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def classify_customers(customer_rows: DataFrame) -> DataFrame:
    """Distinct customer rows with ``copies``, ``failures`` and ``reason``.

    Reason, first that applies: null_key, duplicate_key (a smaller distinct
    row has the same id), bad_domain. NULL when the row loads.
    """
    distinct = _distinct_with_copies(customer_rows)
    flagged = customer_domain_failures(_first_row_flag(distinct, "customer_id", CUSTOMER_COMPARE))
    reason = (
        F.when(F.col("customer_id").isNull(), "null_key")
        .when(~F.col("is_first"), "duplicate_key")
        .when(F.size("failures") > 0, "bad_domain")
    )
    return flagged.withColumn("reason", reason)


def classify_products(product_rows: DataFrame) -> DataFrame:
    """Distinct product rows with ``copies``, ``failures`` and ``reason``."""
    distinct = _distinct_with_copies(product_rows)
    flagged = product_domain_failures(_first_row_flag(distinct, "product_id", PRODUCT_COMPARE))
    reason = (
        F.when(F.col("product_id").isNull(), "null_key")
        .when(~F.col("is_first"), "duplicate_key")
        .when(F.size("failures") > 0, "bad_domain")
    )
    return flagged.withColumn("reason", reason)


def classify_orders(order_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct order rows with ``copies``, ``known_customer`` and ``reason``.

    ``customers`` is the loaded customer table. Reason, first that applies:
    null_key, duplicate_key (a row of the same order has a smaller customer,
    NULL smallest), unknown_customer (a non-NULL customer that did not load).
    """
    distinct = _first_row_flag(_distinct_with_copies(order_rows), "order_id", ["customer_id"])
    known = customers.select("customer_id", F.lit(True).alias("known_customer"))
    flagged = distinct.join(known, "customer_id", "left").withColumn(
        "known_customer", F.coalesce("known_customer", F.lit(False))
    )
    reason = (
        F.when(F.col("order_id").isNull(), "null_key")
        .when(~F.col("is_first"), "duplicate_key")
        .when(F.col("customer_id").isNotNull() & ~F.col("known_customer"), "unknown_customer")
    )
    return flagged.withColumn("reason", reason)


def classify_units(unit_rows: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the unit file with ``units`` and ``reason``.

    Reason: null_key, unknown_order, unknown_product; NULL when the pair
    becomes an order line.
    """
    pairs = unit_rows.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("units"))
    o = orders.select("order_id", F.lit(True).alias("_known_order"))
    p = products.select("product_id", F.lit(True).alias("_known_product"))
    flagged = pairs.join(o, "order_id", "left").join(p, "product_id", "left")
    reason = (
        F.when(F.col("order_id").isNull() | F.col("product_id").isNull(), "null_key")
        .when(F.col("_known_order").isNull(), "unknown_order")
        .when(F.col("_known_product").isNull(), "unknown_product")
    )
    return flagged.withColumn("reason", reason).drop("_known_order", "_known_product")


def customers_from(classified: DataFrame) -> DataFrame:
    """Loaded customer rows, still with raw city, state and zip text."""
    return classified.where(F.col("reason").isNull())


def build_customers(customer_rows: DataFrame) -> DataFrame:
    """One typed customer row per accepted customer id."""
    return customer_table(customers_from(classify_customers(customer_rows)))


def customer_table(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.col("street1").alias("address1"),
        C.blank_to_null(F.col("street2")).alias("address2"),
        C.clean_date(F.col("birth_date")).alias("birth_date"),
        C.clean_zip(F.col("zip")).alias("zip"),
    )


def city_table(accepted: DataFrame) -> DataFrame:
    """One city and state per normalised zip, from the lowest customer id."""
    return (
        accepted.select("customer_id", C.clean_zip(F.col("zip")).alias("zip"), "city", "state")
        .where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.min_by(F.struct("city", "state"), F.col("customer_id")).alias("_c"))
        .select("zip", "_c.city", "_c.state")
    )


def build_cities(customer_rows: DataFrame) -> DataFrame:
    return city_table(customers_from(classify_customers(customer_rows)))


def product_table(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "product_id",
        "name",
        C.clean_price(F.col("current_price")).alias("current_price"),
        "qty_on_hand",
    )


def build_products(product_rows: DataFrame) -> DataFrame:
    """One typed product row per accepted product id, prices as decimal(6,2)."""
    return product_table(classify_products(product_rows))


def order_table(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "order_id",
        "customer_id",
        F.lit(None).cast("date").alias("date_placed"),
        F.lit(None).cast("date").alias("date_shipped"),
    )


def build_orders(order_rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """One order row per accepted order id; the file carries no dates."""
    customers = build_customers(customer_rows)
    return order_table(classify_orders(order_rows, customers))


def order_line_table(classified_units: DataFrame) -> DataFrame:
    return classified_units.where(F.col("reason").isNull()).select(
        "order_id", "product_id", F.col("units").cast("int").alias("quantity")
    )


def build_order_lines(
    unit_rows: DataFrame, order_rows: DataFrame, product_rows: DataFrame, customer_rows: DataFrame
) -> DataFrame:
    """Order lines: the quantity of an (order, product) pair is its number of unit rows."""
    orders = build_orders(order_rows, customer_rows)
    products = build_products(product_rows)
    return order_line_table(classify_units(unit_rows, orders, products))


@dataclass(frozen=True)
class Classified:
    """The four load files, classified."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    units: DataFrame


def classify_all(
    customer_rows: DataFrame, product_rows: DataFrame, order_rows: DataFrame, unit_rows: DataFrame
) -> Classified:
    customers = classify_customers(customer_rows)
    products = classify_products(product_rows)
    customer = customer_table(customers_from(customers))
    orders = classify_orders(order_rows, customer)
    units = classify_units(unit_rows, order_table(orders), product_table(products))
    return Classified(customers, products, orders, units)
