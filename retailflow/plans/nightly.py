"""The nightly load: rebuild the store from the four files, then backfill it.

``loaded_store`` and ``backfilled_store`` describe the tables lazily, so a
report can run straight from the files as one optimised plan.
``load_store`` and ``backfill_store`` are the jobs that write the tables
(and the load's quarantine) to a store folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import backfill as B
from retailflow.operators import ingest as I
from retailflow.operators import integrity as K
from retailflow.sources import raw as R
from retailflow.sources.store import Store, deal, write_dealt, write_store, write_table


@dataclass(frozen=True)
class LoadFiles:
    """The four raw load files."""

    customer_rows: DataFrame
    product_rows: DataFrame
    order_rows: DataFrame
    unit_rows: DataFrame


def read_load_files(spark: SparkSession, folder: str) -> LoadFiles:
    return LoadFiles(
        R.read_customer_rows(spark, folder),
        R.read_product_rows(spark, folder),
        R.read_order_rows(spark, folder),
        R.read_unit_rows(spark, folder),
    )


def store_from_classified(c: I.Classified) -> Store:
    accepted = I.customers_from(c.customers)
    return Store(
        city=I.city_table(accepted),
        customer=I.customer_table(accepted),
        product=I.product_table(c.products),
        orders=I.order_table(c.orders),
        order_line=I.order_line_table(c.units),
    )


def classify(files: LoadFiles) -> I.Classified:
    return I.classify_all(files.customer_rows, files.product_rows, files.order_rows, files.unit_rows)


def loaded_store(files: LoadFiles) -> Store:
    """The store as the load builds it, described lazily."""
    return store_from_classified(classify(files))


def backfilled_store(files: LoadFiles) -> Store:
    """The store after load and backfill, described lazily."""
    return B.backfill(loaded_store(files))


def load_store(files: LoadFiles, dst: str) -> tuple[Store, DataFrame]:
    """Rebuild the store in ``dst`` from the four files and quarantine refused rows.

    Writes city, customer, product, orders and order_line below ``dst`` and
    the refused rows, with their reasons, to ``dst/quarantine``. Each file is
    classified once; the classifications are persisted for the run (and
    rebuilt from the files if an executor is lost), then released, so no
    staging data is kept. Returns the written store and one row per table:
    ``table_name``, ``loaded_rows``, ``rejected_rows``.
    """
    spark = files.customer_rows.sparkSession
    customers = I.classify_customers(files.customer_rows).persist(StorageLevel.MEMORY_AND_DISK)
    products = I.classify_products(files.product_rows).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = I.customers_from(customers)
    first = Store(
        city=I.city_table(accepted),
        customer=I.customer_table(accepted),
        product=I.product_table(products),
        orders=spark.createDataFrame([], "order_id bigint"),
        order_line=spark.createDataFrame([], "order_id bigint"),
    )
    first = write_store(first, dst, only=("city", "customer", "product"))
    orders = I.classify_orders(files.order_rows, first.customer).persist(StorageLevel.MEMORY_AND_DISK)
    order_table = write_dealt(I.order_table(orders), f"{dst}/orders", "order_id")
    units = I.classify_units(files.unit_rows, order_table, first.product).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    line_table = write_table(I.order_line_table(units), f"{dst}/order_line")
    quarantine = write_table(
        K.load_rejections(I.Classified(customers, products, orders, units)), f"{dst}/quarantine"
    )
    for df in (customers, products, orders, units):
        df.unpersist()
    store = first.replace(orders=order_table, order_line=line_table, path=dst)
    return store, load_summary(store, quarantine)


def load_summary(store: Store, quarantine: DataFrame) -> DataFrame:
    """Rows loaded and distinct raw rows rejected per written table."""
    sources = {
        "city": None,
        "customer": "customer_rows",
        "product": "product_rows",
        "orders": "order_rows",
        "order_line": "unit_rows",
    }
    rejected = quarantine.groupBy("source").agg(
        F.sum(F.when(F.col("source") == "unit_rows", F.col("copies")).otherwise(F.lit(1)))
        .cast("bigint")
        .alias("rejected_rows")
    )
    loaded = None
    for table, source in sources.items():
        part = getattr(store, table).agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(table).alias("table_name"), F.lit(source).alias("source"), "loaded_rows"
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    return (
        loaded.join(rejected, "source", "left")
        .select(
            "table_name",
            "loaded_rows",
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        )
    )


def backfill_store(store: Store, dst: str) -> Store:
    """Migrate, price lines, total orders and store the purchases report in ``dst``.

    The priced lines are written first; totals and the purchases report are
    then computed from the written lines, so the pricing join runs once. Lines and
    orders are dealt by order, as nearly all later steps join or total them by order.
    """
    from retailflow.operators.reports import customer_purchases

    migrated = B.migrate(store)
    # Totals follow from the other columns, so they are worked out where the lines arrive.
    priced = deal(B.fill_unit_prices(migrated.order_line, migrated.product), "order_id")
    lines = write_dealt(B.with_line_total(priced), f"{dst}/order_line", "order_id")
    orders = write_dealt(B.fill_order_totals(migrated.orders, lines), f"{dst}/orders", "order_id")
    priced = migrated.replace(order_line=lines, orders=orders)
    priced = write_store(priced, dst, only=("city", "customer", "product"))
    purchases = write_table(customer_purchases(priced), f"{dst}/customer_purchases")
    return priced.replace(customer_purchases=purchases, path=dst)
