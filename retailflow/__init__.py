"""retailflow: a retail order store rebuilt as Spark jobs.

The package loads the nightly customer, product, order and order-line files
into checked tables, backfills prices and totals, builds the who-bought-what
reports and the per-customer JSON documents, and applies batches or streams
of order-line and product changes while keeping stock, prices, totals, the
price log and the stored reports consistent.

Modules:
    schemas             declared table and change schemas, column limits
    session             session defaults and the shared work folder
    sources.raw         readers for the four load files and the change feed
    sources.store       the Store of tables, written and read as Parquet
    functions.cleaning  column expressions that clean raw text
    functions.lists     ordered, delimited lists built in two aggregation steps
    operators.*         load, checks, backfill, reports, documents, changes
    plans.*             the composed jobs (nightly load, daily run)
    streaming.*         change processing as a Structured Streaming query
"""

__version__ = "0.1.0"
