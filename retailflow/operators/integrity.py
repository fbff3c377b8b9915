"""Integrity checks of the load: keys, references and value domains.

Each check lists the refused rows with a reason; a refused row never
reaches the store. Identical raw rows count once everywhere except in the
unit file, where each row is a unit sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators import ingest as I

KEY_REASONS = ("null_key", "duplicate_key")


def check_customer_keys(customer_rows: DataFrame) -> DataFrame:
    """Distinct customer rows refused for a NULL or repeated customer id."""
    c = I.classify_customers(customer_rows)
    return c.where(F.col("reason").isin(*KEY_REASONS)).select(
        "customer_id", "first_name", "last_name", "email", "reason"
    )


def check_product_keys(product_rows: DataFrame) -> DataFrame:
    """Distinct product rows refused for a NULL or repeated product id."""
    p = I.classify_products(product_rows)
    return p.where(F.col("reason").isin(*KEY_REASONS)).select(
        "product_id",
        "name",
        F.col("current_price").alias("price_text"),
        "qty_on_hand",
        "reason",
    )


def check_order_keys(order_rows: DataFrame) -> DataFrame:
    """Distinct order rows refused for a NULL or repeated order id.

    Of the rows of one order the one with the smallest customer (NULL
    smallest) is kept.
    """
    rows = I._first_row_flag(I._distinct_with_copies(order_rows), "order_id", ["customer_id"])
    reason = F.when(F.col("order_id").isNull(), "null_key").when(~F.col("is_first"), "duplicate_key")
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "customer_id", "reason")
    )


def check_order_references(order_rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Distinct order rows naming a customer that did not load; NULL passes."""
    customers = I.build_customers(customer_rows).select("customer_id")
    distinct = order_rows.select("order_id", "customer_id").distinct()
    return (
        distinct.where(F.col("customer_id").isNotNull())
        .join(customers, "customer_id", "left_anti")
        .select("order_id", "customer_id", F.lit("unknown_customer").alias("reason"))
    )


def check_line_references(
    unit_rows: DataFrame, order_rows: DataFrame, product_rows: DataFrame, customer_rows: DataFrame
) -> DataFrame:
    """Refused (order, product) pairs of the unit file with their unit count."""
    c = I.classify_all(customer_rows, product_rows, order_rows, unit_rows)
    return c.units.where(F.col("reason").isNotNull()).select(
        "order_id", "product_id", "units", "reason"
    )


def check_domains(customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """One row per distinct raw row and value that breaks its declared type or length."""
    cust = I.customer_domain_failures(customer_rows.distinct()).select(
        F.lit("customer").alias("table_name"),
        F.col("customer_id").alias("row_id"),
        F.explode("failures").alias("f"),
    )
    prod = I.product_domain_failures(product_rows.distinct()).select(
        F.lit("product").alias("table_name"),
        F.col("product_id").alias("row_id"),
        F.explode("failures").alias("f"),
    )
    return cust.unionByName(prod).select(
        "table_name", "row_id", F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value")
    )


def load_rejections(classified: I.Classified) -> DataFrame:
    """The load's quarantine: every refused raw row with its first reason.

    One row per distinct refused row of the customer, product and order
    files and per refused (order, product) pair of the unit file; ``copies``
    is the number of raw rows it stands for.
    """
    refused = F.col("reason").isNotNull()
    cust = classified.customers.where(refused).select(
        F.lit("customer_rows").alias("source"),
        F.col("customer_id").alias("id"),
        F.lit(None).cast("bigint").alias("product_id"),
        "copies",
        "reason",
    )
    prod = classified.products.where(refused).select(
        F.lit("product_rows").alias("source"),
        F.col("product_id").alias("id"),
        F.lit(None).cast("bigint").alias("product_id"),
        "copies",
        "reason",
    )
    orders = classified.orders.where(refused).select(
        F.lit("order_rows").alias("source"),
        F.col("order_id").alias("id"),
        F.lit(None).cast("bigint").alias("product_id"),
        "copies",
        "reason",
    )
    units = classified.units.where(refused).select(
        F.lit("unit_rows").alias("source"),
        F.col("order_id").alias("id"),
        "product_id",
        F.col("units").alias("copies"),
        "reason",
    )
    return cust.unionByName(prod).unionByName(orders).unionByName(units)
