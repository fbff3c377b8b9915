"""The views of a change batch, compared with what the row model saw."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from retailflow.operators import batch as BT
from retailflow.operators import changes as CH
from retailflow.operators import refresh as RF
from retailflow.plans import nightly as N
from rowmodel import apply_changes, dedupe, quarantine_reason


@pytest.fixture(scope="module")
def batch(spark, tmp_path_factory):
    folder = data_dir("odd")
    root = str(tmp_path_factory.mktemp("views"))
    loaded, _ = N.load_store(N.read_load_files(spark, folder), f"{root}/loaded")
    store = N.backfill_store(loaded, f"{root}/backfilled")
    changes = pq.read_table(f"{folder}/line_changes.parquet").to_pylist()
    lines = {(r.order_id, r.product_id): (r.quantity, r.unit_price) for r in store.order_line.collect()}
    products = {r.product_id: [r.name, r.current_price, r.qty_on_hand] for r in store.product.collect()}
    orders = {r.order_id: r.customer_id for r in store.orders.collect()}
    events = []
    _, refused, lines_after, products_after, _, renamed = apply_changes(lines, products, set(orders), changes, events=events)
    result = BT.apply_batch(store, spark.read.parquet(f"{folder}/line_changes.parquet"))
    return store, result, events, changes, refused, lines_after, products_after, orders, renamed


def rows(df):
    return Counter(map(tuple, df.collect()))


def cols(e):
    return e["set_cols"] or []


def test_lines_written(batch):
    _, r, events, *_ = batch
    done = [e for e in events if e["status"] == "accepted" and e["new"]]
    image = lambda e, value: (e["seq"], *e["new_key"], value)
    inserted, updated = ([e for e in done if e["op"] == op] for op in ("line_insert", "line_update"))
    assert rows(BT.default_quantity(r.ledger, r.feed)) == Counter(image(e, e["new"][0]) for e in inserted + [e for e in updated if "quantity" in cols(e)])
    assert rows(BT.price_new_lines(r.ledger)) == Counter(image(e, e["new"][1]) for e in inserted)
    assert rows(BT.reprice_lines(r.ledger)) == Counter(image(e, e["new"][1]) for e in updated)


def test_stock_rules(batch):
    _, r, events, *_ = batch
    of = lambda kind: [e for e in events if e["kind"] == kind]
    moved = lambda e, p: (e["seq"], p, e["moved"], e["before"][p], e["status"], e["after"][p])
    assert rows(BT.reserve_stock(r.ledger)) == Counter(moved(e, e["product_id"]) for e in of("reserve"))
    assert rows(BT.adjust_stock(r.ledger)) == Counter(moved(e, e["product_id"]) for e in of("adjust"))
    assert rows(BT.transfer_stock(r.ledger)) == Counter(
        (e["seq"], e["product_id"], e["new_product_id"], e["moved"], e["status"], e["after"][e["product_id"]], e["after"][e["new_product_id"]])
        for e in of("transfer")
    )
    assert rows(BT.release_stock(r.ledger)) == Counter((e["seq"], *e["key"], e["moved"], e["after"][e["product_id"]]) for e in of("release"))


def test_stock_movements(batch):
    store, r, events, *_ = batch
    names = ["reserved", "adjusted", "transferred_in", "returned", "released", "resets"]
    sums, closing, first = defaultdict(Counter), {}, events[0]["before"]
    for e in events:
        if e["status"] != "accepted" or not e["kind"]:
            continue
        p, kind = e["product_id"], e["kind"]
        name = {"reserve": "reserved", "adjust": "adjusted", "release": "released", "reset": "resets", "transfer": "returned"}[kind]
        sums[p][name] += {"reset": 1, "transfer": e["old"] and e["old"][0]}.get(kind, e["moved"])
        closing[p] = e["after"][p]
        if kind == "transfer":
            sums[e["new_product_id"]]["transferred_in"] += e["moved"]
            closing[e["new_product_id"]] = e["after"][e["new_product_id"]]
    want = Counter((p, first[p], *(sums[p][n] for n in names), closing[p]) for p in closing)
    assert rows(BT.stock_movements(store.product, r.ledger)) == want


def test_refusals_and_days(batch):
    _, r, events, changes, refused, _, products_after, *_ = batch
    at = {c["seq"]: c["ts"] for c in changes}
    lost = [(s, op, why, at[s]) for s, op, why in refused] + [(e["seq"], e["op"], e["reason"], e["ts"]) for e in events if e["status"] == "rejected"]
    assert rows(BT.rejected_changes(r.deduped, r.quarantined, r.ledger)) == Counter(lost)
    total = lambda line: line[0] * line[1] if line and None not in line else Decimal(0)
    days = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for *_, ts in lost:
        days[ts.date()][1] += 1
    for e in events:
        if e["status"] == "accepted":
            day = days[e["ts"].date()]
            day[0] += 1
            day[2] += (e["new"] or [0])[0] - (e["old"] or [0])[0]
            day[3] += total(e["new"]) - total(e["old"])
    got = BT.daily_sales(r.deduped, r.quarantined, r.ledger)
    assert rows(got) == Counter((d, *v) for d, v in days.items())
    assert isinstance(got.first().day, datetime.date) and sum(v[0] + v[1] for v in days.values()) == len(dedupe(changes))
    short = defaultdict(lambda: [0, 0])
    for e in events:
        if e["reason"] == "insufficient_stock":
            p = e["new_product_id"] if e["kind"] == "transfer" else e["product_id"]
            short[p][0] += 1
            short[p][1] += e["moved"]
    after = BT.products_after(batch[0].product, r.ledger, r.feed)
    assert short and rows(BT.unmet_demand(after, r.ledger)) == Counter((p, products_after[p][0], *v, products_after[p][2]) for p, v in short.items())


def test_touched_keys_and_links(batch):
    store, r, events, changes, _, lines_after, _, orders, _ = batch
    touched = {"order": set(), "product": set(), "customer": set()}
    names = {p: row.name for row in store.product.collect() for p in [row.product_id]}
    renamed = set()
    for e in events:
        if e["status"] != "accepted":
            continue
        for key in (e["key"], e["new_key"]):
            if key:
                touched["order"].add(key[0])
                touched["product"].add(key[1])
        if e["op"] == "product_update" and "name" in cols(e):
            touched["product"].add(e["product_id"])
            renamed |= {e["product_id"]} if names[e["product_id"]] != e["name"] else set()
            names[e["product_id"]] = e["name"]
    touched["customer"] = {orders[o] for o in touched["order"]} | {orders[o] for o, p in lines_after if p in renamed}
    want = Counter((kind, i) for kind, ids in touched.items() for i in ids if i is not None)
    assert rows(RF.affected_keys(store, r.ledger, r.feed, BT.lines_after(store.order_line, r.ledger))) == want
    group = {}
    for c in dedupe(changes):
        if c["op"] == "line_update" and not quarantine_reason(c) and "product_id" in cols(c) and c["new_product_id"] != c["product_id"]:
            a, b = (group.setdefault(p, {p}) for p in (c["product_id"], c["new_product_id"]))
            a |= b
            group.update(dict.fromkeys(a, a))
    assert rows(CH.linked_product_groups(r.feed)) == Counter((p, min(g)) for p, g in group.items())
