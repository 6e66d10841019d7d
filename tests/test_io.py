"""Loading under fixed schemas and CSV export keep every value exactly."""

import datetime as dt
import os
from decimal import Decimal

from tidemark import schemas
from tidemark.operators import staging
from tidemark.sources import files

from helpers import rows_of


def test_csv_export_round_trip_keeps_nulls_commas_and_quotes(spark, scratch):
    staged = spark.createDataFrame(
        [
            ("o1", "c1", dt.date(2024, 1, 2), "completed", Decimal("12.50"), "USD", dt.date(2024, 1, 3), False, False),
            ("o2", 'c,"2', dt.date(2024, 2, 1), "pending", None, "USD", None, True, False),
            ("o3", None, dt.date(2024, 3, 31), "cancelled", Decimal("-0.01"), "USD", dt.date(2024, 3, 31), False, False),
            # Made-up ids with white space at both ends, a line break and no text at all.
            ("o4", " c1 ", dt.date(2024, 3, 31), "a\nb", None, "", None, False, False),
        ],
        "order_id string, customer_id string, order_date date, status string, total_amount decimal(18,2), "
        "currency string, updated_at date, is_amount_missing boolean, is_near_zero_cancelled boolean",
    )
    path = os.path.join(scratch, "export")
    files.export_csv(files.orders_as_text(staged), path, files.EXPORT_COLUMNS)
    header = next(open(os.path.join(path, f)).readline() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert header.strip() == ",".join(files.EXPORT_COLUMNS)
    text = schemas.T.StructType([schemas.T.StructField(c, schemas.S) for c in files.EXPORT_COLUMNS])
    back = sorted(rows_of(files.read_landed(spark, path, text, "csv", multi_line=True)))
    assert back == [
        ("o1", "c1", "2024-01-02", "completed", "12.50", "USD", "2024-01-03"),
        ("o2", 'c,"2', "2024-02-01", "pending", None, "USD", None),
        ("o3", None, "2024-03-31", "cancelled", "-0.01", "USD", "2024-03-31"),
        ("o4", " c1 ", "2024-03-31", "a\nb", None, "", None),
    ]


def test_csv_landing_keeps_text_exactly_and_never_guesses_types(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up order lines; the amounts and dates are deliberately malformed.
    with open(os.path.join(landing, "orders_20240102.csv"), "w") as f:
        f.write("order_id,customer_id,order_date,status,total_amount,currency,updated_at\n")
        f.write('o1,c1,invalid_date,completed,"1,5",USD,2024-01-02\n')
        f.write("o2,c2, 2024-01-05 ,pending,,USD,2024-01-05\n")
        f.write('o3,c3,2024-01-05,shipped,"",USD,2024-01-05\n')
    raw = files.read_landed_order_csv(spark, landing)
    assert raw.schema["order_date"].dataType == schemas.S and raw.schema["loaded_at"].dataType == schemas.TS
    rows = {r.order_id: r for r in raw.collect()}
    assert rows["o1"].total_amount == "1,5" and rows["o1"].order_date == "invalid_date"
    assert rows["o2"].order_date == " 2024-01-05 " and rows["o2"].total_amount is None
    assert rows["o3"].total_amount == ""
    assert {r.source_file for r in rows.values()} == {"orders_20240102.csv"}
    typed = {r.order_id: r for r in staging.orders_typed(raw).collect()}
    assert typed["o1"].total_amount is None and typed["o2"].order_date is None and typed["o3"].total_amount is None


def test_ingest_replaces_instead_of_appending(spark, scratch):
    source = os.path.join(scratch, "source")
    spark.createDataFrame(
        [("c1", " A@x.COM ", "US", "2024-01-01"), ("c2", "", None, "invalid_date"), ("c3", None, "DE", None)],
        schemas.RAW_CUSTOMERS,
    ).write.parquet(source)
    target = os.path.join(scratch, "raw_customers")
    first, n1 = files.ingest(spark, source, schemas.RAW_CUSTOMERS, target)
    second, n2 = files.ingest(spark, source, schemas.RAW_CUSTOMERS, target)
    assert n1 == n2 == 3
    assert sorted(rows_of(second), key=str) == sorted(
        [("c1", " A@x.COM ", "US", "2024-01-01"), ("c2", "", None, "invalid_date"), ("c3", None, "DE", None)], key=str
    )


def test_views_and_empty_relations_keep_their_types(spark):
    from tidemark.sources.storage import empty_relation, publish_view

    mart = empty_relation(spark, schemas.MONTHLY_REVENUE)
    assert mart.isEmpty() and mart.schema == schemas.MONTHLY_REVENUE
    view = publish_view(mart, "marts", "fct_monthly_revenue")
    assert spark.sql(f"SELECT count(*) AS n FROM {view}").first().n == 0
    assert spark.table(view).schema == schemas.MONTHLY_REVENUE


def test_ingest_records_the_rows_read(spark, scratch):
    source = os.path.join(scratch, "source")
    spark.createDataFrame([("p1", "A", "Home", "1.00"), ("p2", None, None, None)], schemas.RAW_PRODUCTS).write.parquet(source)
    log = os.path.join(scratch, "load_log")
    files.ingest(spark, source, schemas.RAW_PRODUCTS, os.path.join(scratch, "raw"), load_log=log)
    files.ingest(spark, source, schemas.RAW_PRODUCTS, os.path.join(scratch, "raw"), load_log=log)
    entries = spark.read.parquet(os.path.join(log, "*")).collect()
    assert [e.rows_read for e in entries] == [2, 2]
