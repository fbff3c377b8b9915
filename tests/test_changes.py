"""Change batches: the hand-worked script, and the row model on real tables."""

from __future__ import annotations

import dataclasses
import datetime
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import load_files
from retailflow import schemas as S
from retailflow.operators import batch as BT
from retailflow.operators import changes as CH
from retailflow.operators import refresh as RF
from retailflow.operators import reports as P
from retailflow.plans import nightly as N
from rowmodel import apply_changes

TS = datetime.datetime(2026, 3, 1, 12, 0, 0)


def change(seq, op, order_id=None, product_id=None, **kw):
    row = {f.name: None for f in S.LINE_CHANGES.fields}
    row.update(seq=seq, ts=TS + datetime.timedelta(minutes=seq), op=op, order_id=order_id, product_id=product_id)
    row.update(kw)
    return row


def P2(x):
    return Decimal(x).quantize(Decimal("0.01"))


# The change script worked out by hand against the fixture store.
SCRIPT = [
    change(1, "line_insert", 104, 11),
    change(2, "line_insert", 101, 11, quantity=5),
    change(3, "line_insert", 102, 11, quantity=4),
    change(4, "product_update", None, 2, current_price=P2("3.00"), set_cols=["current_price"]),
    change(5, "product_update", None, 2, current_price=P2("3.00"), set_cols=["current_price"]),
    change(6, "line_update", 100, 2, quantity=5, set_cols=["quantity"]),
    change(7, "line_update", 103, 10, new_product_id=2, set_cols=["product_id"]),
    change(8, "line_update", 101, 2, new_product_id=10, quantity=2, set_cols=["product_id", "quantity"]),
    change(9, "line_update", 105, 2, new_product_id=12, set_cols=["product_id"]),
    change(10, "line_delete", 102, 11),
    change(11, "line_insert", 100, 2, quantity=1),
    change(12, "line_insert", 999, 2, quantity=1),
    change(13, "product_update", None, 11, name="Floor Lamp", set_cols=["name"]),
    change(14, "line_update", 105, 2, new_order_id=104, set_cols=["order_id"]),
]


@pytest.fixture(scope="module")
def fixture_store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("changes"))
    loaded, _ = N.load_store(load_files(spark, f"{folder}/files"), f"{folder}/loaded")
    store = N.backfill_store(loaded, f"{folder}/backfilled")
    return store.replace(product_buyers=P.product_buyers(store))


@pytest.fixture(scope="module")
def script_result(spark, fixture_store):
    changes = spark.createDataFrame(SCRIPT, S.LINE_CHANGES)
    result = BT.apply_batch(fixture_store, changes)
    return result, BT.store_after(fixture_store, result)


def test_script_ledger(script_result):
    result, _ = script_result
    got = {r.seq: (r.status, r.reason) for r in result.ledger.collect()}
    rejected = {s: why for s, (st, why) in got.items() if st == "rejected"}
    assert rejected == {2: "insufficient_stock", 9: "insufficient_stock", 11: "duplicate_key", 12: "unknown_order"}
    assert len(got) == 14


def test_script_stock(script_result):
    _, after = script_result
    stock = {r.product_id: r.qty_on_hand for r in after.product.collect()}
    assert stock == {2: 7, 10: 2, 11: 4, 12: 0}


def test_script_lines_and_totals(script_result):
    _, after = script_result
    lines = sorted((r.order_id, r.product_id, r.quantity, r.unit_price) for r in after.order_line.collect())
    assert lines == [
        (100, 2, 5, P2("2.50")),
        (100, 10, 1, P2("1200.00")),
        (101, 10, 2, P2("2.50")),
        (102, 2, 1, P2("2.50")),
        (103, 2, 1, P2("3.00")),
        (104, 2, 1, P2("2.50")),
        (104, 11, 1, P2("20.00")),
    ]
    totals = {r.order_id: r.order_total for r in after.orders.collect()}
    assert totals == {
        100: P2("1212.50"),
        101: P2("5.00"),
        102: P2("2.50"),
        103: P2("3.00"),
        104: P2("22.50"),
        105: None,
    }


def test_script_reports_and_log(script_result):
    _, after = script_result
    cp = {r.customer_id: r.products for r in after.customer_purchases.collect()}
    assert cp == {1: "2 Bolt|10 Desk", 2: "2 Bolt|11 Floor Lamp", 3: None, 10: "2 Bolt"}
    pb = {r.product_id: r.customers for r in after.product_buyers.collect()}
    assert pb == {2: "1 Ada Stone,2 Ben Reed,10 Di Reed", 10: "1 Ada Stone", 11: "2 Ben Reed", 12: None}
    log = [(r.log_id, r.product_id, r.old_price, r.new_price) for r in after.price_change_log.collect()]
    assert log == [(4, 2, P2("2.50"), P2("3.00"))]


def test_keyed_refresh_equals_full_rebuild(script_result):
    _, after = script_result
    assert sorted(map(tuple, after.customer_purchases.collect())) == sorted(
        map(tuple, P.customer_purchases(after).collect())
    )
    assert sorted(map(tuple, after.product_buyers.collect())) == sorted(
        map(tuple, P.product_buyers(after).collect())
    )


def test_quarantine_reasons(spark):
    rows = [
        change(1, None, 1, 1),
        change(2, "LINE_INSERT", 1, 1),
        change(3, "line_insert ", 1, 1),
        change(4, "line_delete", None, 1),
        change(5, "product_update", None, None, set_cols=["name"]),
        change(6, "line_update", 1, 1, set_cols=[]),
        change(7, "line_update", 1, 1, set_cols=["customer_id"]),
        change(8, "line_update", 1, 1, set_cols=["product_id"]),
        change(9, "product_update", None, 1, set_cols=["quantity"]),
        change(10, "product_update", None, 1, set_cols=None),
        change(11, "line_insert", 1, 1, set_cols=["nonsense"]),
        change(11, "line_insert", 1, 1, set_cols=["nonsense"]),
    ]
    df = spark.createDataFrame(rows, S.LINE_CHANGES)
    got = {r.seq: r.reason for r in CH.quarantine_changes(CH.dedupe_changes(df)).collect()}
    assert got == {
        1: "invalid_op",
        2: "invalid_op",
        3: "invalid_op",
        4: "null_key",
        5: "null_key",
        6: "bad_set_cols",
        7: "bad_set_cols",
        8: "bad_set_cols",
        9: "bad_set_cols",
        10: "bad_set_cols",
    }


# ---------------------------------------------------------------- row model


def _python_store(store):
    lines = {(r.order_id, r.product_id): (r.quantity, r.unit_price) for r in store.order_line.collect()}
    products = {r.product_id: [r.name, r.current_price, r.qty_on_hand] for r in store.product.collect()}
    orders = {r.order_id for r in store.orders.select("order_id").collect()}
    return lines, products, orders


def _changes(folder):
    return pq.read_table(f"{folder}/line_changes.parquet").to_pylist()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def real_store(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    root = str(tmp_path_factory.mktemp(f"real-{request.param}"))
    loaded, _ = N.load_store(N.read_load_files(spark, folder), f"{root}/loaded")
    store = N.backfill_store(loaded, f"{root}/backfilled")
    return folder, store


@pytest.mark.parametrize("mode", [CH.PRODUCT_ONLY, CH.ANY_CHANGE])
def test_batch_matches_row_model(spark, real_store, mode):
    folder, store = real_store
    lines, products, orders = _python_store(store)
    ledger, quarantined, m_lines, m_products, m_log, m_renamed = apply_changes(
        lines, products, orders, _changes(folder), mode
    )
    changes = spark.read.parquet(f"{folder}/line_changes.parquet")
    result = BT.apply_batch(store, changes, mode, chunk_width=64)
    after = BT.store_after(store, result, chunk_width=64)

    got_ledger = sorted(tuple(r) for r in BT.ledger_rows(result.ledger).collect())
    assert got_ledger == sorted(ledger)
    got_q = sorted(tuple(r) for r in result.quarantined.collect())
    assert got_q == sorted(quarantined)

    got_lines = {(r.order_id, r.product_id): (r.quantity, r.unit_price) for r in after.order_line.collect()}
    assert got_lines == m_lines
    got_products = {r.product_id: [r.name, r.current_price, r.qty_on_hand] for r in after.product.collect()}
    assert got_products == m_products
    got_log = sorted(tuple(r) for r in after.price_change_log.collect())
    assert got_log == sorted(m_log)
    renamed = RF.renamed_products(store.product, result.ledger, result.feed).collect()
    assert {r.product_id: r.product_name for r in renamed} == m_renamed


def test_split_batches_equal_one_batch(spark, real_store):
    folder, store = real_store
    changes = spark.read.parquet(f"{folder}/line_changes.parquet")
    whole = BT.store_after(store, BT.apply_batch(store, changes))
    cut = changes.agg(F.expr("percentile_disc(0.5) within group (order by seq)")).collect()[0][0]
    first = BT.apply_batch(store, changes.where(F.col("seq") <= cut))
    mid = BT.store_after(store, first)
    mid = mid.replace(**{k: v.checkpoint() for k, v in mid.tables().items()})
    second = BT.apply_batch(mid, changes.where(F.col("seq") > cut))
    split = BT.store_after(mid, second)
    for table in ("order_line", "product", "orders", "price_change_log"):
        a = sorted(map(tuple, getattr(whole, table).collect()))
        b = sorted(map(tuple, getattr(split, table).collect()))
        assert a == b, table


def test_rejected_change_alters_nothing(spark, fixture_store):
    # An insert beyond stock, then the same insert within stock.
    rows = [change(1, "line_insert", 104, 12, quantity=1), change(2, "line_insert", 104, 11, quantity=5)]
    result = BT.apply_batch(fixture_store, spark.createDataFrame(rows, S.LINE_CHANGES))
    after = BT.store_after(fixture_store, result)
    statuses = {r.seq: r.status for r in result.ledger.collect()}
    assert statuses == {1: "rejected", 2: "accepted"}
    stock = {r.product_id: r.qty_on_hand for r in after.product.collect()}
    assert stock[12] == 0 and stock[11] == 0
    assert dataclasses.is_dataclass(result)


def test_exchange_fold_equals_grouped_fold(spark, real_store):
    folder, store = real_store
    feed = CH.change_feed(CH.dedupe_changes(spark.read.parquet(f"{folder}/line_changes.parquet")))
    exchanged = sorted(map(tuple, CH.run_fold(store, feed).collect()), key=repr)
    grouped = sorted(map(tuple, CH.run_fold_grouped(store, feed).collect()), key=repr)
    assert exchanged == grouped


def test_busy_product_in_segments(spark, fixture_store):
    """Made-up changes, half of them to one product, whose stock is set now and then."""
    r = random.Random(8)
    rows = []
    for seq in range(1, 401):
        p = 2 if r.random() < 0.5 else r.choice([10, 11, 12])
        order, kind = r.choice([100, 101, 102, 103, 104, 105]), r.random()
        if kind < 0.12:
            rows.append(change(seq, "product_update", None, p, qty_on_hand=r.randint(0, 9), set_cols=["qty_on_hand"]))
        elif kind < 0.5:
            rows.append(change(seq, "line_insert", order, p, quantity=r.randint(1, 4)))
        elif kind < 0.65:
            rows.append(change(seq, "line_delete", order, p))
        elif kind < 0.8:
            rows.append(change(seq, "line_update", order, p, quantity=r.randint(1, 6), set_cols=["quantity"]))
        elif kind < 0.9:
            rows.append(change(seq, "line_update", order, p, new_order_id=r.choice([100, 102, 104]), set_cols=["order_id"]))
        else:
            rows.append(change(seq, "line_update", order, p, new_product_id=r.choice([2, 10, 11]), set_cols=["product_id"]))
    ledger, *_ = apply_changes(*_python_store(fixture_store), rows)
    feed = CH.change_feed(spark.createDataFrame(rows, S.LINE_CHANGES))
    inputs = CH.exchange_rows(CH.fold_input(fixture_store, feed, None, 64))
    cut, several = CH.in_segments(inputs, 25, 64)
    sizes = [row["count"] for row in cut.groupBy(*CH.UNIT).count().collect()]
    assert several and max(sizes) <= 60 < cut.where("stock_key = 2").count()
    got = CH.run_fold(fixture_store, feed, chunk_width=64, segment_changes=25)
    assert sorted(map(tuple, BT.ledger_rows(got).collect())) == sorted(ledger)


def test_reconciliation_checks(spark, real_store):
    folder, store = real_store
    changes = spark.read.parquet(f"{folder}/line_changes.parquet")
    result = BT.apply_batch(store, changes)
    after = BT.store_after(store, result)
    assert RF.total_mismatches(after.orders, after.order_line).count() == 0
    lines, products, orders = _python_store(store)
    _, _, _, m_products, _, _ = apply_changes(lines, products, orders, _changes(folder))
    negative = {p for p, v in m_products.items() if v[2] is not None and v[2] < 0}
    got = {r.product_id for r in BT.stock_below_zero(after.product, result.ledger).collect()}
    assert got == negative


def test_later_rounds_fold_only_what_is_open(spark, fixture_store, monkeypatch):
    """A made-up move: once it is accepted, only its old product is folded again."""
    line = fixture_store.order_line.orderBy("order_id", "product_id").first()
    held = {r.product_id for r in fixture_store.order_line.where(F.col("order_id") == line.order_id).collect()}
    free, other, *_ = sorted({r.product_id for r in fixture_store.product.collect()} - held)
    rows = [
        change(1, "product_update", None, free, qty_on_hand=99, set_cols=["qty_on_hand"]),
        change(2, "line_update", line.order_id, line.product_id, new_product_id=free, set_cols=["product_id"]),
        change(3, "product_update", None, other, qty_on_hand=5, set_cols=["qty_on_hand"]),
    ]
    written, stage = [], CH.stage

    def counted(df, name):
        table = stage(df, name)
        if name == "fold_round":
            written.append(table.count())
        return table

    monkeypatch.setattr(CH, "stage", counted)
    ledger = CH.run_fold(fixture_store, CH.change_feed(spark.createDataFrame(rows, S.LINE_CHANGES))).collect()
    assert {r.seq: r.status for r in ledger} == {1: "accepted", 2: "accepted", 3: "accepted"}
    assert written == [4, 1]
