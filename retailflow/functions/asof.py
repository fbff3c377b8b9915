"""As-of lookup: the latest event value of a key strictly before each request.

Used to find a product's price just before a change. A plain window over
the key would put all events and requests of a hot product into one task,
so the scan is split in two levels:

1. Rows are cut into chunks of ``chunk_width`` consecutive order values.
   Within each (key, chunk) a window finds the last event before every
   request; this step is parallel even for a hot key.
2. Per (key, chunk) the last event of the chunk is aggregated (one row per
   chunk), and a window over these few rows per key carries the value into
   later chunks. Requests without an earlier event in their own chunk take
   the carried value.

The result is exact: the same as one sequential scan per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 20


def asof_before(
    requests: DataFrame,
    events: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out`` to ``requests``: the ``value`` of the last event with a smaller ``order``.

    ``requests`` has columns ``key`` and ``order`` (plus any others, kept);
    ``events`` has ``key``, ``order`` and ``value``. A NULL ``value`` is a
    real event (the value became NULL). Requests with no earlier event get
    NULL and ``<out>_found`` false. An event at the same order as a request
    is not before it. A request is identified by its (``key``, ``order``) pair.
    """
    ev_rows = events.select(
        F.col(key).alias("_k"),
        F.col(order).alias("_o"),
        F.struct(F.col(value).alias("v")).alias("_ev"),
        F.lit(False).alias("_req"),
    )
    rq_rows = requests.select(
        F.col(key).alias("_k"),
        F.col(order).alias("_o"),
        F.lit(None).cast(ev_rows.schema["_ev"].dataType).alias("_ev"),
        F.lit(True).alias("_req"),
    ).distinct()
    rows = ev_rows.unionByName(rq_rows).withColumn("_c", F.floor(F.col("_o") / F.lit(chunk_width)))

    # At equal order a request sorts before the event, so it sees only
    # strictly earlier events.
    in_chunk = (
        Window.partitionBy("_k", "_c")
        .orderBy("_o", F.col("_req").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = rows.withColumn("_prev", F.last("_ev", ignorenulls=True).over(in_chunk))

    chunk_last = (
        rows.where(F.col("_ev").isNotNull())
        .groupBy("_k", "_c")
        .agg(F.max_by("_ev", "_o").alias("_chunk_ev"))
    )
    chunks_needed = rows.where(F.col("_req")).select("_k", "_c").distinct()
    per_chunk = chunks_needed.join(chunk_last, ["_k", "_c"], "full")
    carry_w = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumn("_carry", F.last("_chunk_ev", ignorenulls=True).over(carry_w)).select(
        "_k", "_c", "_carry"
    )

    answered = (
        local.where(F.col("_req"))
        .join(carried, ["_k", "_c"], "left")
        .select(
            F.col("_k").alias(key),
            F.col("_o").alias(order),
            F.coalesce("_prev", "_carry").alias("_found"),
        )
    )
    return (
        requests.join(answered, [key, order], "left")
        .withColumn(out, F.col("_found.v"))
        .withColumn(f"{out}_found", F.col("_found").isNotNull())
        .drop("_found")
    )
