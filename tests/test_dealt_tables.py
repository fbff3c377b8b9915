"""Stored tables dealt by order: joins by order leave their rows where they are."""

from __future__ import annotations

import pytest

from fixtures import load_files
from retailflow.operators.backfill import order_totals
from retailflow.plans import nightly as N
from retailflow.sources.store import write_dealt


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are between large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lines_and_orders_meet_without_being_sent(spark, scratch, no_broadcasts):
    loaded, _ = N.load_store(load_files(spark, f"{scratch}/files"), f"{scratch}/loaded")
    store = N.backfill_store(loaded, f"{scratch}/backfilled")
    assert exchanges(store.order_line.join(store.orders, "order_id")) == 0
    assert exchanges(order_totals(store.order_line)) == 0
    assert sorted((r.order_id, r.customer_id) for r in store.order_line.join(store.orders, "order_id").collect()) == [
        (100, 1), (100, 1), (101, 1), (102, 2), (103, 10), (105, 1)
    ]


def test_a_table_can_be_dealt_to_the_same_folder_again(spark, scratch):
    write_dealt(spark.range(5).withColumnRenamed("id", "order_id"), f"{scratch}/orders", "order_id")
    again = write_dealt(spark.range(3).withColumnRenamed("id", "order_id"), f"{scratch}/orders", "order_id")
    assert sorted(r.order_id for r in again.collect()) == [0, 1, 2]
    assert spark.read.parquet(f"{scratch}/orders").count() == 3
