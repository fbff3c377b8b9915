"""Reports on the store: name lists, directory, who-bought-what, lookups, figures.

All are joins and aggregations left to Catalyst and adaptive execution;
none collects data to the driver. Lists of buyers and products are built
by :func:`retailflow.functions.lists.ordered_list` from distinct integer
pairs, so the labels are joined only once per distinct pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow import schemas as S
from retailflow.functions.lists import ordered_list
from retailflow.session import stage
from retailflow.sources.store import Store


def customer_names(customer: DataFrame) -> DataFrame:
    """Names as 'LN', 'FN', ranked by last then first name ignoring case, then id.

    Case is ignored by comparing lower-cased text by code point; accents and
    spaces count; NULL names come first. ``position`` runs from 1 without gaps.
    The rank is a global order, computed by a range-partitioned sort rather
    than one single-partition window.
    """
    ordered = customer.select(
        "customer_id",
        F.col("last_name").alias("LN"),
        F.col("first_name").alias("FN"),
        F.lower("last_name").alias("_ln"),
        F.lower("first_name").alias("_fn"),
    )
    sort_cols = [
        F.col("_ln").asc_nulls_first(),
        F.col("_fn").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
    ]
    return _global_rank(ordered, sort_cols).select("position", "customer_id", "LN", "FN")


def _global_rank(df: DataFrame, sort_cols) -> DataFrame:
    """1-based position of each row in a total order, without a single-task window.

    Rows are range-partitioned and sorted; each partition numbers its rows and
    the per-partition counts (one small row per partition) give the offsets.
    """
    # The partition ids must be the same for both uses below, so the sorted
    # rows are written once under the shared checkpoint folder.
    with_pid = stage(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id()),
        "ranked",
    )
    local = with_pid.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*sort_cols))
    )
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("position", (F.coalesce("_off", F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )


def customer_directory(customer: DataFrame, city: DataFrame) -> DataFrame:
    """Customer addresses with city and state; customers without a zip drop out."""
    return customer.join(city, "zip", "inner").select(
        F.col("customer_id").alias("customer_number"),
        "first_name",
        "last_name",
        F.col("address1").alias("street1"),
        F.col("address2").alias("street2"),
        "city",
        "state",
        F.col("zip").alias("zip_code"),
        "email",
    )


def _lines_with_customer(store: Store) -> DataFrame:
    return store.order_line.join(
        store.orders.select("order_id", "customer_id"), "order_id", "inner"
    )


def customer_purchases(store: Store, distinct: bool = True) -> DataFrame:
    """Per customer, the products bought as 'id name' in id order joined by '|'.

    With ``distinct=False`` every order line gives its own entry, so a
    product on several orders repeats. NULL when a customer bought nothing
    with a named product.
    """
    pairs = _lines_with_customer(store).where(F.col("customer_id").isNotNull())
    pairs = pairs.select("customer_id", "product_id")
    if distinct:
        # Dealt by product, the pairs can meet their names where they are made distinct.
        pairs = pairs.repartition("product_id").distinct()
    named = pairs.join(store.product.select("product_id", "name"), "product_id", "inner")
    lists = ordered_list(named, "customer_id", "product_id", "name", "|", "products", numbered=True)
    return store.customer.select("customer_id", "first_name", "last_name").join(
        lists, "customer_id", "left"
    )


def product_buyers(store: Store) -> DataFrame:
    """Per product, its distinct buyers as 'id first last' in id order joined by ','."""
    pairs = (
        _lines_with_customer(store)
        .where(F.col("customer_id").isNotNull())
        .select("product_id", "customer_id")
        # Dealt by customer, the pairs can meet their names where they are made distinct.
        .repartition("customer_id")
        .distinct()
    )
    named = pairs.join(
        store.customer.select("customer_id", "first_name", "last_name"), "customer_id", "inner"
    ).select(
        "product_id",
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
    )
    lists = ordered_list(named, "product_id", "customer_id", "name", ",", "customers", numbered=True)
    return store.product.select("product_id", F.col("name").alias("product_name")).join(
        lists, "product_id", "left"
    )


def purchase_rows_by_customer(store: Store) -> DataFrame:
    """Who bought what as rows, keeping every customer and every order without lines."""
    lines = store.order_line.join(
        store.product.select("product_id", F.col("name").alias("product_name")), "product_id", "left"
    )
    orders = store.orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull())
    return (
        store.customer.select("customer_id")
        .join(orders, "customer_id", "left")
        .join(lines, "order_id", "left")
        .select("customer_id", "order_id", "product_id", "product_name", "quantity", "unit_price")
    )


def purchase_rows_by_product(store: Store) -> DataFrame:
    """Who bought what as rows, keeping every product."""
    buyers = store.orders.select("order_id", "customer_id").join(
        store.customer.select("customer_id", "first_name", "last_name"), "customer_id", "left"
    )
    return (
        store.product.select("product_id")
        .join(store.order_line.select("product_id", "order_id", "quantity"), "product_id", "left")
        .join(buyers, "order_id", "left")
        .select("product_id", "order_id", "customer_id", "first_name", "last_name", "quantity")
    )


def orders_without_lines(store: Store) -> DataFrame:
    return store.orders.join(store.order_line.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id"
    )


def customers_without_purchases(store: Store) -> DataFrame:
    """Customers with no order line on any of their orders, with their order count."""
    buyers = _lines_with_customer(store).select("customer_id").where(F.col("customer_id").isNotNull())
    counts = (
        store.orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        store.customer.select("customer_id", "first_name", "last_name")
        .join(buyers, "customer_id", "left_anti")
        .join(counts, "customer_id", "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
    )


def products_never_sold(store: Store) -> DataFrame:
    return store.product.join(store.order_line.select("product_id"), "product_id", "left_anti").select(
        "product_id", "name", "current_price", "qty_on_hand"
    )


def control_totals(store: Store) -> DataFrame:
    """One row of reconciliation figures for a loaded and backfilled store.

    Each figure is one small aggregate; they are stacked as (name, value)
    rows and turned into one row by a single aggregation.
    """

    def figure(df: DataFrame, name: str, value=None) -> DataFrame:
        value = F.count(F.lit(1)) if value is None else value
        return df.agg(value.cast("decimal(38,2)").alias("value")).select(
            F.lit(name).alias("name"), "value"
        )

    figures = [
        figure(store.customer, "customers"),
        figure(customers_without_purchases(store), "customers_without_purchase"),
        figure(store.product, "products"),
        figure(products_never_sold(store), "products_never_sold"),
        figure(store.orders, "orders"),
        figure(orders_without_lines(store), "orders_without_lines"),
        figure(store.order_line, "units", F.coalesce(F.sum("quantity"), F.lit(0))),
        figure(store.order_line, "order_lines"),
        figure(store.orders, "sum_order_totals", F.coalesce(F.sum("order_total"), F.lit(0))),
    ]
    stacked = figures[0]
    for f in figures[1:]:
        stacked = stacked.unionByName(f)
    counts = [
        "customers",
        "customers_without_purchase",
        "products",
        "products_never_sold",
        "orders",
        "orders_without_lines",
        "units",
        "order_lines",
    ]
    aggs = [F.max(F.when(F.col("name") == n, F.col("value"))).cast("bigint").alias(n) for n in counts]
    aggs.append(
        F.max(F.when(F.col("name") == "sum_order_totals", F.col("value")))
        .cast("decimal(38,2)")
        .alias("sum_order_totals")
    )
    return stacked.agg(*aggs)


def regional_sales(store: Store) -> DataFrame:
    """Customers, orders and order totals per zip of the city table, and in one row for everything without such a zip."""
    zips = store.city.select("zip", F.lit(True).alias("_listed"))
    located = store.customer.select("customer_id", "zip").join(zips, "zip", "left").select(
        "customer_id", F.when(F.col("_listed"), F.col("zip")).alias("zip")
    )
    customers = located.groupBy("zip").agg(F.count("*").alias("customers"))
    orders = store.orders.select("customer_id", "order_total").join(located, "customer_id", "left")
    orders = orders.groupBy("zip").agg(F.count("*").alias("orders"), F.sum("order_total").alias("sales"))
    columns = {"customers": "bigint", "orders": "bigint", "sales": "decimal(38,2)"}
    # Every place adds nothing to its own row, so that it has one.
    places = store.city.select("zip", "city", "state")
    nowhere = store.city.sparkSession.range(1).select(*(F.lit(None).cast("string").alias(c) for c in places.columns))
    rows = places.unionByName(nowhere)
    for part in (customers, orders):
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("zip").agg(
        F.max("city").alias("city"), F.max("state").alias("state"), *(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in columns.items())
    )


PAIR_BLOCK = 256


def bought_together(order_line: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Every pair of products that share an order, with the orders that have both and each of them.

    An order with more than ``block`` products is cut into blocks, and each two blocks meet
    apart from the others, so no task expands a large order alone.
    """
    lines = order_line.select("order_id", "product_id")
    blocks = lines.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("product_id"), F.coalesce("blocks", F.lit(1))).cast("int")
    placed = lines.join(blocks, "order_id", "left").withColumn("own", own).withColumn("last", F.coalesce("blocks", F.lit(1)) - 1)
    left = placed.select("order_id", F.col("product_id").alias("a"), F.col("own").alias("i"), F.explode(F.sequence("own", "last")).alias("j"))
    right = placed.select("order_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"))
    met = left.join(right, ["order_id", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
    pairs = met.groupBy(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_id")).agg(F.count("*").alias("orders_together"))
    counts = lines.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    others = counts.select(F.col("product_id").alias("other_id"), F.col("product_orders").alias("other_orders"))
    return pairs.join(counts, "product_id").join(others, "other_id").select(
        "product_id", "other_id", "orders_together", "product_orders", "other_orders"
    )


def over_limit_totals(store: Store) -> DataFrame:
    """Line and order totals above the historical column limits, never cut."""
    lines = store.order_line.where(F.col("line_total") > F.lit(S.LINE_TOTAL_LIMIT).cast(S.TOTAL)).select(
        F.lit("line").alias("kind"),
        "order_id",
        "product_id",
        F.col("line_total").cast(S.TOTAL).alias("total"),
    )
    orders = store.orders.where(F.col("order_total") > F.lit(S.ORDER_TOTAL_LIMIT).cast(S.TOTAL)).select(
        F.lit("order").alias("kind"),
        "order_id",
        F.lit(None).cast("bigint").alias("product_id"),
        F.col("order_total").cast(S.TOTAL).alias("total"),
    )
    return lines.unionByName(orders)


def _lookup(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(
        (F.col("kind") == F.lit(kind)) & F.col("value").isNotNull() & (F.col("value") != F.lit(""))
    ).select("request_id", F.lower("value").alias("_key"))


def find_customers(customer: DataFrame, requests: DataFrame) -> DataFrame:
    """Customers whose email equals a request value, ignoring case.

    Both sides are lower-cased and joined on equality, a hash join that the
    adaptive planner broadcasts when the request side is small.
    """
    reqs = _lookup(requests, "email")
    cust = customer.where(F.col("email").isNotNull()).select(
        "customer_id", "email", F.lower("email").alias("_key")
    )
    return reqs.join(cust, "_key", "inner").select("request_id", "customer_id", "email")


def find_products(product: DataFrame, requests: DataFrame) -> DataFrame:
    """Products whose name equals a request value, ignoring case; accents count."""
    reqs = _lookup(requests, "product_name")
    prod = product.where(F.col("name").isNotNull()).select(
        "product_id", "name", F.lower("name").alias("_key")
    )
    return reqs.join(prod, "_key", "inner").select("request_id", "product_id", "name")
