"""Hand-written shop data covering every cleaning rule and incremental edge case.

All ids, emails and amounts are made up for the tests. Valid order days run from
2024-01-01 to 2024-03-31 (the default rules).
"""

from __future__ import annotations

import datetime as dt

from tidemark import schemas

CUSTOMERS = [
    ("c1", "a@example.com", "US", "2023-06-19"),
    ("c2", " A@Example.com ", "JP", "2023-05-02"),
    ("c3", "b@example.com", "US", "2023-01-10"),
    ("c4", "", "DE", "2023-02-01"),
    ("c5", None, "DE", "2023-03-01"),
]

BATCH_1_LOADED = dt.datetime(2024, 2, 15, 2, 0, tzinfo=dt.timezone.utc)
BATCH_2_LOADED = dt.datetime(2024, 4, 6, 2, 0, tzinfo=dt.timezone.utc)

# (batch, order_id, customer_id, order_date, status, total_amount, currency, updated_at)
ORDERS = [
    (1, "o01", "c1", "2024-01-01", "completed", "100.00", "USD", "2024-01-02"),  # first valid day
    (1, "o02", "c3", "2024-01-30", "shipped", "50.00", "USD", "2024-01-30"),
    (1, "o03", "c1", "2024-01-31", "completed", "10.00", "USD", "2024-02-01"),  # loses the tie
    (1, "o03", "c1", "2024-01-31", "completed", "20.00", "USD", "2024-02-01"),  # wins the tie
    (1, "o04", "c2", "2024-02-10", "completed", "80.00", "USD", "2024-02-11"),  # only order in February
    (1, "o05", "c1", "invalid_date", "completed", "70.00", "USD", "invalid_date"),
    (1, "o06", "c1", "2024-04-01", "completed", "60.00", "USD", "2024-05-01"),  # future; must not move the mark
    (1, "o07", "c3", "2020-01-01", "completed", "40.00", "USD", "2020-01-15"),  # too old
    (1, "o08", "c3", "2024-03-05", "pending", None, "USD", "2024-03-05"),  # null amount
    (1, "o09", "c3", "2024-03-06", "cancelled", "0.01", "USD", "2024-03-06"),  # near zero
    (1, "o10", "c4", "2024-03-07", "completed", "0.00", "USD", "2024-03-07"),  # completed, no value
    (1, "o11", "c9", "2024-03-08", "completed", "30.00", "USD", "2024-03-08"),  # orphan
    (1, "o12", "c1", "2024-03-31", "completed", "255.00", "USD", "2024-03-31"),  # sets the mark
    (1, "o13", "c2", "2024-01-15", "shipped", "25.00", "USD", "2024-01-16"),  # moved by batch 2
    (2, "o04", "c2", "2024-02-10", "refunded", "80.00", "USD", "2024-04-05"),  # empties February
    (2, "o13", "c2", "2024-03-15", "shipped", "25.00", "USD", "2024-03-31"),  # changes month
    (2, "o14", "c2", "2024-03-01", "completed", "15.00", "USD", "2024-03-01"),  # late, edge of lookback
]


def order_rows(batches=(1, 2)):
    out = []
    for batch, *cols in ORDERS:
        if batch in batches:
            loaded = BATCH_1_LOADED if batch == 1 else BATCH_2_LOADED
            out.append((*cols, f"orders_batch{batch}.csv", loaded))
    return out


def raw_orders(spark, batches=(1, 2)):
    return spark.createDataFrame(order_rows(batches), schemas.RAW_ORDERS)


def raw_customers(spark):
    return spark.createDataFrame(CUSTOMERS, schemas.RAW_CUSTOMERS)

PRODUCTS = [
    ("p1", " Trail shoe ", "Sports ", "42.50"),
    ("p2", "Desk lamp", "Home", "19,99"),
    ("p3", "Cable", None, "N/A"),
    ("p4", "", "Home", "-5.00"),
    ("p5", "Notebook", "  ", ""),
    ("p6", "Chair", "Home", None),
    ("p7", "Kettle", "Home", "2000.00"),
]

# (order_id, line_number, product_id, quantity, unit_price)
ORDER_LINES = [
    ("o01", "1", "p1", "2", "40.00"),
    ("o01", "2", "p2", "1", "20.00"),  # adds up to the order
    ("o01", "2", "p2", "1", "20.00"),  # delivered twice
    ("o02", "1", "p7", "1", "49.99"),  # a cent short
    ("o03", "1", "p5", "4", "5.00"),  # product without a category
    ("o12", "1", "p9", "3", "85.00"),  # unknown product
    ("o12", "2", "p1", "0", "1.00"),
    ("o12", "3", "p1", "1.5", "1.00"),
    ("o13", "1", "p1", "1", "N/A"),
    ("o13", "2", "p1", None, None),
    ("o99", "1", "p1", "1", "9.00"),  # unknown order
]


def _at(day: int, hour: int = 2) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


# (customer_id, country, updated_at, loaded_at)
CUSTOMER_CHANGES = [
    ("c1", "DE", "2024-01-10", _at(1)),
    ("c1", "FR", "2024-01-10", _at(2)),  # same day, loaded later: counts
    ("c1", "FR", "2024-01-10", _at(2)),  # delivered twice
    ("c1", "FR", "2024-02-01", _at(1)),  # no change
    ("c1", None, "2024-02-15", _at(1)),
    ("c1", "US", "2024-03-01", _at(3)),
    ("c2", "AA", "2024-01-15", _at(4)),
    ("c2", "ZZ", "2024-01-15", _at(4)),  # same load: greatest text
    ("c2", None, "2024-01-15", _at(4)),
    ("c3", "US", "invalid_date", _at(9)),
    ("c9", "IT", "2024-03-09", _at(9)),  # only known from changes
]


def write_tables(spark, folder: str) -> None:
    """The hand-written rows as a folder of raw tables, spread over several load days."""
    rows = []
    for i, row in enumerate(order_rows()):
        loaded = row[-1] + dt.timedelta(days=i % 4, hours=i % 3)
        rows.append((*row[:-1], loaded))
    # Delivered twice: identical in every column.
    rows.append(rows[0])
    spark.createDataFrame(rows, schemas.RAW_ORDERS).write.parquet(f"{folder}/raw_orders.parquet")
    spark.createDataFrame(CUSTOMERS, schemas.RAW_CUSTOMERS).write.parquet(f"{folder}/raw_customers.parquet")
    spark.createDataFrame(PRODUCTS, schemas.RAW_PRODUCTS).write.parquet(f"{folder}/raw_products.parquet")
    spark.createDataFrame(ORDER_LINES, schemas.RAW_ORDER_LINES).write.parquet(f"{folder}/raw_order_lines.parquet")
    spark.createDataFrame(CUSTOMER_CHANGES, schemas.RAW_CUSTOMER_CHANGES).write.parquet(f"{folder}/raw_customer_changes.parquet")
