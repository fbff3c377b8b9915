"""The Store: the store's tables as DataFrames, kept as Parquet folders.

Parquet tables are immutable, so every job that changes the store writes a
new store folder and returns a Store that reads from it. Writing cuts the
lineage of the DataFrames before the next job reads them.
"""

from __future__ import annotations

import dataclasses
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CORE_TABLES = ("city", "customer", "product", "orders", "order_line")
OPTIONAL_TABLES = ("price_change_log", "customer_purchases", "product_buyers")


@dataclass(frozen=True)
class Store:
    """The store's tables; the optional ones are None until a job creates them."""

    city: DataFrame
    customer: DataFrame
    product: DataFrame
    orders: DataFrame
    order_line: DataFrame
    price_change_log: DataFrame | None = None
    customer_purchases: DataFrame | None = None
    product_buyers: DataFrame | None = None
    path: str | None = None

    def replace(self, **tables) -> "Store":
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        names = CORE_TABLES + OPTIONAL_TABLES
        return {n: getattr(self, n) for n in names if getattr(self, n) is not None}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table in full and return it read back from the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def deal(df: DataFrame, key: str) -> DataFrame:
    """The rows dealt by ``key`` as :func:`write_dealt` deals them, which then sends none again."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def write_dealt(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write a table in full with its rows dealt to buckets by ``key``; returns it read back.

    Joins and groupings by ``key`` then find its rows where they lie and send none of them to
    other tasks. There are as many buckets as the session has shuffle partitions. The buckets
    are known to the session's catalog, under a name of their own; other sessions can read the
    files as they read any table.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"dealt_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    deal(df, key).write.insertInto(name, overwrite=True)
    return spark.table(name)


def write_store(store: Store, path: str, only: tuple[str, ...] | None = None) -> Store:
    """Write the store's tables below ``path`` and return a Store reading them.

    With ``only``, just those tables are written; the others keep reading
    from where they are.
    """
    written = {}
    for name, df in store.tables().items():
        if only is None or name in only:
            written[name] = write_table(df, f"{path.rstrip('/')}/{name}")
    return store.replace(path=path, **written)


def read_store(spark: SparkSession, path: str) -> Store:
    """Read a store written by :func:`write_store`."""
    from pyspark.errors import AnalysisException

    tables = {}
    for name in CORE_TABLES + OPTIONAL_TABLES:
        try:
            tables[name] = spark.read.parquet(f"{path.rstrip('/')}/{name}")
        except AnalysisException:
            if name in CORE_TABLES:
                raise
    return Store(path=path, **tables)


def materialize(report: DataFrame, path: str) -> DataFrame:
    """Store a report as a table; it stays unchanged until written again."""
    return write_table(report, path)


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per line into a new folder; fail if it exists.

    ``documents`` has a string column ``document``. Each task writes its own
    part file, so the export scales with the number of customers. Returns the
    written lines read back.
    """
    documents.select("document").write.mode("errorifexists").text(path)
    return documents.sparkSession.read.text(path).withColumnRenamed("value", "document")
