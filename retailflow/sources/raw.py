"""Readers for the four nightly load files and the change feed.

The files arrive either as Parquet tables (one column per field, text kept as
text) or as the original comma-separated files with one header row. Both are
read with a declared schema; nothing is inferred. Columns bind by position in
the CSV files, so the header names do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas as S

RAW_TABLES = {
    "customer_rows": S.CUSTOMER_ROWS,
    "product_rows": S.PRODUCT_ROWS,
    "order_rows": S.ORDER_ROWS,
    "unit_rows": S.UNIT_ROWS,
    "line_changes": S.LINE_CHANGES,
    "lookup_requests": S.LOOKUP_REQUESTS,
}


def _conform(df: DataFrame, schema) -> DataFrame:
    """Project a table onto the declared schema, casting where types differ."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw Parquet table ``<folder>/<name>.parquet`` in its declared schema."""
    schema = RAW_TABLES[name]
    return _conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), schema)


def read_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_rows")


def read_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_rows")


def read_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_rows")


def read_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unit_rows")


def read_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_changes")


def read_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")


def _text_schema(names):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _read_csv(spark, path, names, quote='"', escape='"'):
    return spark.read.csv(
        path,
        schema=_text_schema(names),
        header=True,
        quote=quote,
        escape=escape,
        nullValue="\\N",
        emptyValue="",
        mode="PERMISSIVE",
        enforceSchema=True,
    )


def read_customers_csv(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Customer file: ID, FN, LN, CT, ST, ZP, S1, S2, EM, BD; double-quoted fields.

    ``escape`` picks the quote style inside quoted fields: doubled quotes by
    default, or a backslash.
    """
    names = [f.name for f in S.CUSTOMER_ROWS.fields]
    raw = _read_csv(spark, path, names, escape=escape)
    return raw.withColumn("customer_id", F.expr("try_cast(customer_id as bigint)"))


def read_products_csv(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Product file: ID, name, price text such as ``$1,200.00``, stock."""
    names = [f.name for f in S.PRODUCT_ROWS.fields]
    raw = _read_csv(spark, path, names, escape=escape)
    return raw.select(
        F.expr("try_cast(product_id as bigint)").alias("product_id"),
        "name",
        "current_price",
        F.expr("try_cast(qty_on_hand as int)").alias("qty_on_hand"),
    )


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order file: order id, customer id."""
    raw = _read_csv(spark, path, ["order_id", "customer_id"])
    return raw.select(
        F.expr("try_cast(order_id as bigint)").alias("order_id"),
        F.expr("try_cast(customer_id as bigint)").alias("customer_id"),
    )


def read_order_units_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order line file: order id, product id, one row per unit sold; no quoting."""
    raw = _read_csv(spark, path, ["order_id", "product_id"], quote="\u0000")
    return raw.select(
        F.expr("try_cast(order_id as bigint)").alias("order_id"),
        F.expr("try_cast(product_id as bigint)").alias("product_id"),
    )


def read_changes_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
):
    """The change feed as a stream of Parquet files with the declared schema.

    ``path`` is the folder that receives change files; one with a wildcard may also match a single file.
    """
    reader = spark.readStream.schema(S.LINE_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
