"""Declared schemas of the raw files, the store tables and the change feed.

Schemas are fixed and never inferred. Ids are 64-bit; prices are exact
decimals; totals are widened to decimal(18,2) so that no order size can
overflow them.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(6, 2)
TOTAL = T.DecimalType(18, 2)

# Column length limits of the store (characters, not bytes).
CUSTOMER_LIMITS = {
    "first_name": 64,
    "last_name": 32,
    "email": 128,
    "street1": 128,
    "street2": 128,
}
PRODUCT_NAME_LIMIT = 128

# Prices must stay below this value to fit decimal(6,2).
PRICE_CEILING = 10000

# The historical column limits of line and order totals, kept for reporting.
LINE_TOTAL_LIMIT = "99999.99"
ORDER_TOTAL_LIMIT = "999999.99"

CUSTOMER_ROWS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("street1", T.StringType()),
        T.StructField("street2", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

PRODUCT_ROWS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.StringType()),
        T.StructField("qty_on_hand", T.IntegerType()),
    ]
)

ORDER_ROWS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

UNIT_ROWS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

LINE_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("new_order_id", T.LongType()),
        T.StructField("new_product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", PRICE),
        T.StructField("qty_on_hand", T.IntegerType()),
        T.StructField("set_cols", T.ArrayType(T.StringType())),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Store tables, after migration.
CITY = T.StructType(
    [
        T.StructField("zip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address1", T.StringType()),
        T.StructField("address2", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("zip", T.StringType()),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", PRICE),
        T.StructField("qty_on_hand", T.IntegerType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date_placed", T.DateType()),
        T.StructField("date_shipped", T.DateType()),
        T.StructField("order_total", TOTAL),
    ]
)

ORDER_LINE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
        T.StructField("line_total", TOTAL),
    ]
)

PRICE_CHANGE_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("old_price", PRICE),
        T.StructField("new_price", PRICE),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

# Operations a change row may carry, and the columns each update may assign.
LINE_OPS = ("line_insert", "line_update", "line_delete")
PRODUCT_OPS = ("product_update",)
VALID_OPS = LINE_OPS + PRODUCT_OPS
LINE_UPDATE_COLS = ("order_id", "product_id", "quantity", "unit_price")
PRODUCT_UPDATE_COLS = ("name", "current_price", "qty_on_hand")
