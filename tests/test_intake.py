"""New orders, customer edits, bucket tables and products bought together, on the hand-worked store and made-up rows."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

import pytest

from fixtures import load_files
from retailflow.operators import intake as IN
from retailflow.operators import reports as P
from retailflow.plans import jobs
from retailflow.plans import nightly as N

DAY = datetime.date(2026, 3, 1)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("intake"))
    loaded, _ = N.load_store(load_files(spark, f"{folder}/files"), f"{folder}/loaded")
    backfilled = N.backfill_store(loaded, f"{folder}/backfilled")
    return backfilled.replace(product_buyers=P.product_buyers(backfilled))


def test_new_orders(spark, store):
    # Made up: two orders to take, one without a customer, one of an unknown customer, one taken before.
    orders = spark.createDataFrame(
        [(-1, 1, DAY), (-2, None, DAY), (-3, 77, DAY), (100, 1, DAY), (-4, 2, DAY)], "order_id long, customer_id long, date_placed date"
    )
    lines = spark.createDataFrame(
        [(-1, 11, 3, 1), (-2, 11, 3, 2), (-2, 2, 1, 2), (-3, 2, 1, 3), (-4, 11, 2, 4), (-4, 99, 1, 4), (-9, 2, 1, 5)],
        "order_id long, product_id long, quantity int, place long",
    )
    taken = IN.take_orders(store, orders, lines, ["place", "product_id"])
    got = {r.order_id: tuple(r)[1:] for r in IN.taken_orders(taken, taken.after.orders).collect()}
    assert got == {
        -1: (1, DAY, None, 1, 0, 60), -2: (None, DAY, None, 1, 1, 2.5), -3: (77, DAY, "unknown_customer", 0, 0, None),
        100: (1, DAY, "duplicate_key", 0, 0, None), -4: (2, DAY, None, 1, 1, 40),
    }
    assert {r.product_id: r.qty_on_hand for r in taken.after.product.collect()} == {2: 9, 10: 3, 11: 0, 12: 0}
    for table, rebuilt in (("customer_purchases", P.customer_purchases), ("product_buyers", P.product_buyers)):
        assert Counter(map(tuple, getattr(taken.after, table).collect())) == Counter(map(tuple, rebuilt(taken.after).collect()))
    again = IN.check_orders(taken.after, orders.where("order_id != -3"))
    assert {r.reason for r in again.collect()} == {"duplicate_key"}


def test_customer_entries(spark, store, scratch):
    # Made up: an edit, one of case alone, a new customer, a name that is too long, a repeated and a missing id.
    entries = spark.createDataFrame([(1, "Marsh"), (3, "Adams"), (50, "New"), (2, "x" * 33), (1, "Zed"), (None, "y")], "customer_id long, last_name string")
    after, changed = jobs.write_customer_entries(store, entries, f"{scratch}/a")
    assert {r.customer_id for r in changed.collect()} == {1, 3, 50}
    refused = {(r.customer_id, r.reason) for r in spark.read.parquet(f"{scratch}/a/refused_entries").collect()}
    assert refused == {(2, "last_name_too_long"), (1, "duplicate_key"), (None, "null_key")}
    assert {r.customer_id: r.last_name for r in after.customer.collect()} == {1: "Marsh", 2: "Reed", 3: "Adams", 10: "Reed", 50: "New"}
    for table, rebuilt in (("customer_purchases", P.customer_purchases), ("product_buyers", P.product_buyers)):
        assert Counter(map(tuple, getattr(after, table).collect())) == Counter(map(tuple, rebuilt(after).collect()))
    assert jobs.write_customer_entries(after, entries, f"{scratch}/b")[1].isEmpty()


def test_products_bought_together(spark):
    # Made up: small orders, and one with so many products that it is cut into blocks.
    r = random.Random(6)
    orders = {o: r.sample(range(300), r.randint(1, 6)) for o in range(60)} | {60: list(range(300))}
    lines = spark.createDataFrame([(o, p, 1) for o, ps in orders.items() for p in ps], "order_id long, product_id long, quantity int")
    each = Counter(p for ps in orders.values() for p in ps)
    pairs = Counter(pair for ps in orders.values() for pair in itertools.combinations(sorted(ps), 2))
    got = Counter(map(tuple, P.bought_together(lines, block=32).collect()))
    assert got == Counter((a, b, n, each[a], each[b]) for (a, b), n in pairs.items())
