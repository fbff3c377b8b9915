"""Each job with a DuckDB statement of its result must return the same rows.

The statements live beside the jobs (``retailflow/operators/sql``) and read
the raw tables, registered as DuckDB views under their table names.
"""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from retailflow.plans import jobs
from retailflow.plans.statements import duckdb_statements

RAW = ["customer_rows", "product_rows", "order_rows", "unit_rows", "line_changes", "lookup_requests"]
STATEMENTS = duckdb_statements()


def _normalise(value):
    if isinstance(value, list):
        return tuple(_normalise(v) for v in value)
    return value


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_normalise(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_duckdb_statement(spark, name, which):
    folder = data_dir(which)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(_normalise(v) for v in r) for r in df.collect()]
    names, want = _duck(folder, STATEMENTS[name])
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
