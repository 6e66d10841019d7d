"""Fixed schemas of the raw, staged and mart tables.

Raw tables are read under these schemas and never with type inference, so a batch
full of bad dates or amounts cannot change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.functions.parsing import AMOUNT_TYPE

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("order_date", S),
        T.StructField("status", S),
        T.StructField("total_amount", S),
        T.StructField("currency", S),
        T.StructField("updated_at", S),
        T.StructField("source_file", S),
        T.StructField("loaded_at", TS),
    ]
)
RAW_CUSTOMERS = T.StructType(
    [T.StructField(c, S) for c in ("customer_id", "email", "country", "created_at")]
)
RAW_PRODUCTS = T.StructType(
    [T.StructField(c, S) for c in ("product_id", "name", "category", "unit_price")]
)
RAW_ORDER_LINES = T.StructType(
    [T.StructField(c, S) for c in ("order_id", "line_number", "product_id", "quantity", "unit_price")]
)
RAW_CUSTOMER_CHANGES = T.StructType(
    [T.StructField(c, S) for c in ("customer_id", "country", "updated_at")] + [T.StructField("loaded_at", TS)]
)

RAW_ORDER_COLUMNS = RAW_ORDERS.fieldNames()

TYPED_ORDERS = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("order_date", D),
        T.StructField("status", S),
        T.StructField("total_amount", AMOUNT_TYPE),
        T.StructField("currency", S),
        T.StructField("updated_at", D),
    ]
)
TYPED_ORDER_COLUMNS = TYPED_ORDERS.fieldNames()

MONTHLY_REVENUE = T.StructType(
    [
        T.StructField("country", S),
        T.StructField("year_month", S),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
    ]
)
MONTHLY_REVENUE_COLUMNS = MONTHLY_REVENUE.fieldNames()
