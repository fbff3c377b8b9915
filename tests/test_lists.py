"""Ordered lists: right order across ranges of ids, with the entries dealt out once."""

from __future__ import annotations

from retailflow.functions.lists import ordered_list


def test_entries_are_dealt_out_once(spark):
    rows = [(1, i, f"n{i}") for i in range(25, 0, -1)] + [(2, 7, None), (3, 9, "x"), (3, 4, "y"), (None, 1, "z")]
    entries = spark.createDataFrame(rows, "owner long, item long, label string")
    lists = ordered_list(entries, "owner", "item", "label", "|", "names", bucket_width=10)
    assert {row.owner: row.names for row in lists.collect()} == {1: "|".join(f"n{i}" for i in range(1, 26)), 3: "y|x", None: "z"}
    assert lists._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1


def test_numbers_are_added_where_entries_arrive(spark):
    rows = [(1, 30, "c"), (1, 4, "a"), (1, 12, None), (2, 7, "b")]
    entries = spark.createDataFrame(rows, "owner long, item long, label string")
    lists = ordered_list(entries, "owner", "item", "label", "|", "names", bucket_width=10, numbered=True)
    assert {row.owner: row.names for row in lists.collect()} == {1: "4 a|30 c", 2: "7 b"}
    sent = lists._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "concat" not in sent and "FLOOR" not in sent.upper()
