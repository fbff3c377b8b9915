"""Load, backfill, reports and documents on the small hand-worked store."""

from __future__ import annotations

import datetime
import json
import re
from decimal import Decimal

import pytest

from fixtures import load_files
from retailflow.operators import reports as P
from retailflow.plans import nightly as N


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    files = load_files(spark, f"{folder}/files")
    loaded, summary = N.load_store(files, f"{folder}/loaded")
    backfilled = N.backfill_store(loaded, f"{folder}/backfilled")
    return files, loaded, summary, backfilled


def test_cities_normalise_zips_and_keep_first_spelling(stores):
    _, loaded, _, _ = stores
    cities = sorted(tuple(r) for r in loaded.city.collect())
    assert cities == [("00501", "Holtsville", "NY"), ("73301", "Austin", "TX")]


def test_customers_dates_and_blank_addresses(stores):
    _, loaded, _, _ = stores
    rows = {r.customer_id: r for r in loaded.customer.collect()}
    assert rows[1].birth_date == datetime.date(1990, 1, 2)
    assert rows[2].birth_date == datetime.date(1985, 12, 31)
    assert rows[3].birth_date is None and rows[10].birth_date is None
    assert rows[2].address2 == "Apt 4"
    assert all(rows[k].address2 is None for k in (1, 3, 10))
    assert rows[1].address1 == "1 Main St, Rear"
    assert rows[10].zip == "00501"


def test_order_lines_count_units_and_backfill_prices(stores):
    _, _, _, store = stores
    lines = sorted((r.order_id, r.product_id, r.quantity, r.unit_price) for r in store.order_line.collect())
    assert lines == [
        (100, 2, 2, Decimal("2.50")),
        (100, 10, 1, Decimal("1200.00")),
        (101, 2, 1, Decimal("2.50")),
        (102, 2, 1, Decimal("2.50")),
        (103, 10, 1, Decimal("1200.00")),
        (105, 2, 1, Decimal("2.50")),
    ]


def test_order_totals_null_for_empty_order(stores):
    _, _, _, store = stores
    totals = {r.order_id: r.order_total for r in store.orders.collect()}
    assert totals == {
        100: Decimal("1205.00"),
        101: Decimal("2.50"),
        102: Decimal("2.50"),
        103: Decimal("1200.00"),
        104: None,
        105: Decimal("2.50"),
    }


def test_customer_names_ignore_case(stores):
    _, loaded, _, _ = stores
    rows = sorted(P.customer_names(loaded.customer).collect(), key=lambda r: r.position)
    assert [(r.LN, r.FN) for r in rows] == [("adams", "Cy"), ("Reed", "Ben"), ("Reed", "Di"), ("Stone", "Ada")]
    assert [r.position for r in rows] == [1, 2, 3, 4]


def test_purchase_lists(stores):
    _, _, _, store = stores
    cp = {r.customer_id: r.products for r in P.customer_purchases(store).collect()}
    assert cp == {1: "2 Bolt|10 Desk", 2: "2 Bolt", 3: None, 10: "10 Desk"}
    allp = {r.customer_id: r.products for r in P.customer_purchases(store, distinct=False).collect()}
    assert allp[1] == "2 Bolt|2 Bolt|2 Bolt|10 Desk"
    pb = {r.product_id: r.customers for r in P.product_buyers(store).collect()}
    assert pb == {2: "1 Ada Stone,2 Ben Reed", 10: "1 Ada Stone,10 Di Reed", 11: None, 12: None}


def test_purchase_pairs_are_dealt_once_before_they_meet_names(stores):
    """Pairs made distinct in one deal and named in another would send all of them twice."""
    _, _, _, store = stores
    for report in (P.customer_purchases(store), P.product_buyers(store)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(\w+#\d+L?, \w+#", plan)


def test_stored_purchases_report_equals_view(stores):
    _, _, _, store = stores
    stored = sorted(tuple(r) for r in store.customer_purchases.collect())
    fresh = sorted(tuple(r) for r in P.customer_purchases(store).collect())
    assert stored == fresh


def test_load_summary_counts(stores):
    _, _, summary, _ = stores
    got = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in summary.collect()}
    assert got == {
        "city": (2, 0),
        "customer": (4, 0),
        "product": (4, 0),
        "orders": (6, 0),
        "order_line": (6, 0),
    }


def test_migration_is_repeatable(stores):
    from retailflow.operators.backfill import migrate

    _, _, _, store = stores
    once = migrate(store)
    twice = migrate(once)
    assert sorted(map(tuple, once.order_line.collect())) == sorted(map(tuple, twice.order_line.collect()))
    assert once.order_line.columns == twice.order_line.columns
    assert "order_total" in twice.orders.columns
