"""Runnable jobs: each takes a session and the folder of the raw tables.

Every job reads the raw load files (and the change feed where it needs
one) from ``folder`` and returns a DataFrame. Jobs that must leave tables
behind write them below a fresh folder under ``spark.checkpoint.dir``.
The report jobs run straight from the files as one lazily built plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import cleaning as C
from retailflow.operators import backfill as B
from retailflow.operators import batch as BT
from retailflow.operators import changes as CH
from retailflow.operators import documents as D
from retailflow.operators import ingest as I
from retailflow.operators import intake as IN
from retailflow.operators import integrity as K
from retailflow.operators import nearest as NT
from retailflow.operators import refresh as RF
from retailflow.operators import reports as P
from retailflow.plans import nightly as N
from retailflow.session import new_work_dir, stage
from retailflow.sources import raw as R
from retailflow.sources.buckets import BucketTable
from retailflow.sources.store import export_documents, materialize, write_store, write_table

# ---------------------------------------------------------------- cleaning


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    rows = R.read_customer_rows(spark, folder)
    return rows.select(
        "customer_id",
        F.col("birth_date").alias("birth_text"),
        C.clean_date(F.col("birth_date")).alias("birth_date"),
    )


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    rows = R.read_customer_rows(spark, folder)
    return rows.select("customer_id", "street2", C.blank_to_null(F.col("street2")).alias("address2"))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    rows = R.read_product_rows(spark, folder)
    return rows.select(
        "product_id",
        F.col("current_price").alias("price_text"),
        C.clean_price(F.col("current_price")).alias("current_price"),
        C.price_valid(F.col("current_price")).alias("valid"),
    )


def clean_zips(spark: SparkSession, folder: str) -> DataFrame:
    rows = R.read_customer_rows(spark, folder)
    return rows.select(
        "customer_id",
        F.col("zip").alias("zip_raw"),
        C.clean_zip(F.col("zip")).alias("zip"),
        C.zip_valid(F.col("zip")).alias("valid"),
    )


# ---------------------------------------------------------------- load


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    return I.build_customers(R.read_customer_rows(spark, folder))


def build_cities(spark: SparkSession, folder: str) -> DataFrame:
    return I.build_cities(R.read_customer_rows(spark, folder))


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    return I.build_products(R.read_product_rows(spark, folder))


def build_orders(spark: SparkSession, folder: str) -> DataFrame:
    return I.build_orders(R.read_order_rows(spark, folder), R.read_customer_rows(spark, folder))


def build_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    f = N.read_load_files(spark, folder)
    return I.build_order_lines(f.unit_rows, f.order_rows, f.product_rows, f.customer_rows)


def check_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_customer_keys(R.read_customer_rows(spark, folder))


def check_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_product_keys(R.read_product_rows(spark, folder))


def check_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_order_keys(R.read_order_rows(spark, folder))


def check_order_references(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_order_references(R.read_order_rows(spark, folder), R.read_customer_rows(spark, folder))


def check_line_references(spark: SparkSession, folder: str) -> DataFrame:
    f = N.read_load_files(spark, folder)
    return K.check_line_references(f.unit_rows, f.order_rows, f.product_rows, f.customer_rows)


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_domains(R.read_customer_rows(spark, folder), R.read_product_rows(spark, folder))


def load_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the store in a fresh work folder; one row of figures per table."""
    _, summary = N.load_store(N.read_load_files(spark, folder), new_work_dir(spark, "store"))
    return summary


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load and return its written quarantine table."""
    dst = new_work_dir(spark, "store")
    N.load_store(N.read_load_files(spark, folder), dst)
    return spark.read.parquet(f"{dst}/quarantine")


# ---------------------------------------------------------------- backfill


def _loaded(spark: SparkSession, folder: str):
    return N.loaded_store(N.read_load_files(spark, folder))


def _backfilled(spark: SparkSession, folder: str):
    return N.backfilled_store(N.read_load_files(spark, folder))


def migrate_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then migrate twice; the second run must change nothing."""
    once = B.migrate(_loaded(spark, folder))
    return B.migrate(once).order_line


def fill_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    store = B.migrate(_loaded(spark, folder))
    return B.fill_unit_prices(store.order_line, store.product)


def with_line_total(spark: SparkSession, folder: str) -> DataFrame:
    store = B.migrate(_loaded(spark, folder))
    return B.with_line_total(B.fill_unit_prices(store.order_line, store.product))


def fill_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _backfilled(spark, folder).orders.select("order_id", "customer_id", "order_total")


def _written_backfill(spark: SparkSession, folder: str):
    root = new_work_dir(spark, "store")
    loaded, _ = N.load_store(N.read_load_files(spark, folder), f"{root}/loaded")
    return N.backfill_store(loaded, f"{root}/backfilled")


def backfill_store(spark: SparkSession, folder: str) -> DataFrame:
    store = _written_backfill(spark, folder)
    return store.orders.select("order_id", "customer_id", "date_placed", "order_total")


def rebuild_customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    store = _written_backfill(spark, folder)
    return materialize(P.customer_purchases(store), f"{store.path}/customer_purchases")


def materialize_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    store = _written_backfill(spark, folder)
    return materialize(P.product_buyers(store), f"{store.path}/product_buyers")


# ---------------------------------------------------------------- reports


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.orders_without_lines(_loaded(spark, folder))


def customers_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return P.customers_without_purchases(_loaded(spark, folder))


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    return P.products_never_sold(_loaded(spark, folder))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return P.control_totals(_written_backfill(spark, folder))


def over_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    return P.over_limit_totals(_written_backfill(spark, folder))


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return P.customer_names(_loaded(spark, folder).customer)


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    store = _loaded(spark, folder)
    return P.customer_directory(store.customer, store.city)


def purchase_rows_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return P.purchase_rows_by_customer(_backfilled(spark, folder))


def purchase_rows_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return P.purchase_rows_by_product(_loaded(spark, folder))


def product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_buyers(_loaded(spark, folder))


def customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return P.customer_purchases(_loaded(spark, folder))


def customer_purchases_all(spark: SparkSession, folder: str) -> DataFrame:
    return P.customer_purchases(_loaded(spark, folder), distinct=False)


def find_customers(spark: SparkSession, folder: str) -> DataFrame:
    return P.find_customers(_loaded(spark, folder).customer, R.read_lookup_requests(spark, folder))


def find_products(spark: SparkSession, folder: str) -> DataFrame:
    return P.find_products(_loaded(spark, folder).product, R.read_lookup_requests(spark, folder))


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    return P.regional_sales(_written_backfill(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return P.bought_together(stage(_loaded(spark, folder).order_line, "order_line"))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup requests without a match, each with the closest stored email or product name."""
    store, requests = _loaded(spark, folder), R.read_lookup_requests(spark, folder)
    found = P.find_customers(store.customer, requests).select("request_id").unionByName(P.find_products(store.product, requests).select("request_id"))
    emails = store.customer.select(F.lit("email").alias("kind"), F.col("email").alias("value"))
    names = store.product.select(F.lit("product_name").alias("kind"), F.col("name").alias("value"))
    missed = requests.where(F.col("kind").isin("email", "product_name")).join(found, "request_id", "left_anti")
    return NT.nearest_texts(missed, emails.unionByName(names))


# ---------------------------------------------------------------- documents


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    return D.order_details(_backfilled(spark, folder))


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    return D.customer_documents(_backfilled(spark, folder))


def export_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    store = _written_backfill(spark, folder)
    return export_documents(D.customer_documents(store), f"{store.path}/export")


# ---------------------------------------------------------------- intake


def take_orders(spark: SparkSession, folder: str, orders: DataFrame, lines: DataFrame, order: list[str]) -> DataFrame:
    """Take new orders into the store of ``folder`` and write all it changes; one row per new order."""
    store = _store_for_changes(spark, folder)
    intake = IN.take_orders(store, orders, lines, order)
    after = write_store(intake.after, f"{store.path}-after", only=BT.CHANGED_TABLES)
    write_table(intake.orders.where("reason is not null"), f"{store.path}-after/refused_orders")
    write_table(intake.result.ledger.where("status = 'rejected'"), f"{store.path}-after/refused_lines")
    return IN.taken_orders(intake, after.orders)


def update_customers(spark: SparkSession, folder: str, entries: DataFrame) -> DataFrame:
    """Take customer entries (customer_id, last_name) into the store of ``folder``; returns the stored purchases report."""
    store = _store_for_changes(spark, folder)
    after, _ = write_customer_entries(store, entries, f"{store.path}-after")
    return after.customer_purchases


def write_customer_entries(store, entries: DataFrame, path: str):
    """Write the customers and stored reports that ``entries`` change below ``path``; returns the store and the changed ids.

    Only rows of changed customers, and of products they bought, are computed again.
    """
    checked = write_table(IN.check_customer_entries(entries), f"{path}/entries")
    write_table(checked.where("reason is not null"), f"{path}/refused_entries")
    customer = write_table(IN.customers_after(store.customer, checked.where("reason is null")), f"{path}/customer")
    changed = write_table(IN.changed_customers(store.customer, customer), f"{path}/changed_customers")
    after = store.replace(customer=customer)
    purchases = BucketTable.create(store.customer_purchases, f"{path}/customer_purchases", "customer_id")
    buyers = BucketTable.create(store.product_buyers, f"{path}/product_buyers", "product_id")
    bought = IN.products_bought_by(after, changed)
    return after.replace(
        customer_purchases=purchases.replace(changed, RF.purchases_of(after, changed)),
        product_buyers=buyers.replace(bought, RF.buyers_of(after, bought)),
    ), changed


# ---------------------------------------------------------------- changes


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return R.read_line_changes(spark, folder)


def dedupe_changes(spark: SparkSession, folder: str) -> DataFrame:
    return CH.dedupe_changes(_changes(spark, folder))


def quarantine_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that can never apply, written with their reason."""
    refused = CH.quarantine_changes(CH.dedupe_changes(_changes(spark, folder)))
    return materialize(refused, new_work_dir(spark, "quarantine_changes"))


def linked_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    return CH.linked_product_groups(CH.change_feed(CH.dedupe_changes(_changes(spark, folder))))


def _store_for_changes(spark: SparkSession, folder: str):
    """The backfilled store with its stored buyers report, written once.

    A change batch reads the store in many steps (fold input, exchange
    rounds, refreshes); reading written tables keeps the load from being
    recomputed in each of them.
    """
    store = _written_backfill(spark, folder)
    buyers = materialize(P.product_buyers(store), f"{store.path}/product_buyers")
    return store.replace(product_buyers=buyers)


def _batch(spark: SparkSession, folder: str, mode: str = CH.PRODUCT_ONLY):
    store = _store_for_changes(spark, folder)
    return store, BT.apply_batch(store, _changes(spark, folder), mode)


def apply_change_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load, backfill, apply all changes and write the new store, ledger and quarantine."""
    root = new_work_dir(spark, "store")
    loaded, _ = N.load_store(N.read_load_files(spark, folder), f"{root}/loaded")
    store = N.backfill_store(loaded, f"{root}/backfilled")
    buyers = materialize(P.product_buyers(store), f"{root}/backfilled/product_buyers")
    store = store.replace(product_buyers=buyers)
    result = BT.apply_batch(store, _changes(spark, folder))
    ledger = write_table(result.ledger, f"{root}/ledger")
    write_table(result.quarantined, f"{root}/quarantine_changes")
    write_store(BT.store_after(store, result), f"{root}/after", only=BT.CHANGED_TABLES)
    return BT.ledger_rows(ledger)


def default_quantity(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.default_quantity(r.ledger, r.feed)


def price_new_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.price_new_lines(r.ledger)


def reprice_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.reprice_lines(r.ledger)


def reprice_lines_any_change(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder, CH.ANY_CHANGE)
    return BT.reprice_lines(r.ledger)


def reserve_stock(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.reserve_stock(r.ledger)


def adjust_stock(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.adjust_stock(r.ledger)


def transfer_stock(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.transfer_stock(r.ledger)


def release_stock(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.release_stock(r.ledger)


def rejected_changes(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.rejected_changes(r.deduped, r.quarantined, r.ledger)


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's price changes to the stored log; rows already there stay as they are."""
    store = _written_backfill(spark, folder)
    feed = CH.change_feed(CH.dedupe_changes(_changes(spark, folder)))
    new = BT.price_change_log(store.product, BT.accepted_product_updates(store.product, feed), feed)
    path = f"{store.path}/price_change_log"
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def affected_keys(spark: SparkSession, folder: str) -> DataFrame:
    store, r = _batch(spark, folder)
    return RF.affected_keys(store, r.ledger, r.feed, BT.lines_after(store.order_line, r.ledger))


def _refreshed(spark: SparkSession, folder: str, table: str, kind: str, key: str, fresh) -> DataFrame:
    """Apply the changes, then replace the touched rows of one stored table, leaving the files of its other buckets."""
    store, r = _batch(spark, folder)
    stored = BucketTable.create(getattr(store, table), f"{store.path}-stored/{table}", key)
    after, keys = BT.tables_after(store, r)
    touched = RF.touched_keys(keys, kind, key)
    return stored.replace(touched, fresh(after, touched))


def refresh_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals after the changes; only touched orders are written again."""
    touched_orders = lambda after, touched: after.orders.join(touched, "order_id", "left_semi")
    return _refreshed(spark, folder, "orders", "order", "order_id", touched_orders).select("order_id", "customer_id", "order_total")


def refresh_customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The stored purchases report after the changes; only touched customers are written again."""
    return _refreshed(spark, folder, "customer_purchases", "customer", "customer_id", RF.purchases_of)


def refresh_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The stored buyers report after the changes; only touched products are written again."""
    return _refreshed(spark, folder, "product_buyers", "product", "product_id", RF.buyers_of)


def propagate_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Carry new product names into the stored buyers report; returns the renamed products."""
    store = _store_for_changes(spark, folder)
    feed = CH.change_feed(CH.dedupe_changes(_changes(spark, folder)))
    renamed = RF.renamed_products(store.product, BT.accepted_product_updates(store.product, feed), feed)
    renamed = materialize(renamed, f"{store.path}-after/renamed_products")
    materialize(RF.propagate_renames(store.product_buyers, renamed), f"{store.path}-after/product_buyers")
    return renamed


def products_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    store, r = _batch(spark, folder)
    return BT.products_after(store.product, r.ledger, r.feed)


def lines_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    store, r = _batch(spark, folder)
    return BT.lines_after(store.order_line, r.ledger)


def documents_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    store, r = _batch(spark, folder)
    return D.customer_documents(BT.store_after(store, r))


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    store, r = _batch(spark, folder)
    return BT.stock_movements(store.product, r.ledger)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _batch(spark, folder)
    return BT.daily_sales(r.deduped, r.quarantined, r.ledger)


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    store, r = _batch(spark, folder)
    return BT.unmet_demand(BT.products_after(store.product, r.ledger, r.feed), r.ledger)


def total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total disagrees with their lines once the day's changes are applied."""
    store, r = _batch(spark, folder)
    after = BT.store_after(store, r)
    return RF.total_mismatches(after.orders, after.order_line)


def stock_below_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Products left with negative stock once the day's changes are applied."""
    store, r = _batch(spark, folder)
    return BT.stock_below_zero(BT.products_after(store.product, r.ledger, r.feed), r.ledger)
