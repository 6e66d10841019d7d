"""The published catalogue, customers of any period, and unusual load days."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import arrivals
from tidemark.sources import tables

from conftest import data_dir
from helpers import rows_of


def test_catalogue_before_and_after_the_first_load(spark, scratch):
    before = jobs.build_catalog_run(spark, scratch).orderBy("layer", "relation", "position").collect()
    assert spark.sql("select * from marts_fct_monthly_revenue").columns[0] == "country"
    folder = data_dir("odd")
    after = jobs.build_catalog_run(spark, folder).orderBy("layer", "relation", "position").collect()
    assert [tuple(r)[:7] for r in before] == [tuple(r)[:7] for r in after] and len(after) == 9 + 4 + 4 + 9 + 7 + 4 + 8 + 5
    assert all(tuple(r)[7:] == (0, 0, 0) for r in before) and all(r.description.strip() for r in before)
    found = {(r.relation, r.column_name): (r.data_type, r.row_count, r.null_count, r.distinct_count) for r in after}
    for relation, df in (("orders", tables.raw_orders(spark, folder)), ("stg_orders", jobs.stage_orders(spark, folder))):
        for c in ("total_amount", "order_date"):
            n, filled, distinct = df.agg(F.count(F.lit(1)), F.count(c), F.count_distinct(c)).first()
            assert found[relation, c] == (df.schema[c].dataType.simpleString(), n, n - filled, distinct)
    joined = "select count(*) from staging_stg_orders join staging_stg_customers using (customer_id)"
    assert spark.sql(joined).first()[0] > 0


def test_customers_of_any_period(spark):
    folder = data_dir("sf0.01")
    bought = {}
    for r in jobs.enrich_orders(spark, folder).where("is_valid").select("country", "order_date", "customer_id").collect():
        bought.setdefault(r.country, []).append((r.order_date, r.customer_id))
    rows = jobs.active_customers_any_period(spark, folder).collect()
    assert len(rows) == len({(r.country, r.last_day) for r in rows}) and {r.last_day for r in rows} >= {dt.date(2024, 2, 29), dt.date(2024, 3, 31)}
    for r in rows:
        ages = [((r.last_day - day).days, customer) for day, customer in bought[r.country]]
        now = {c for age, c in ages if 0 <= age < 30}
        before = {c for age, c in ages if 30 <= age < 60}
        assert r.order_count == sum(0 <= age < 30 for age, _ in ages)
        assert abs(r.active_customers - len(now)) <= 0.05 * len(now)
        assert abs(r.previous_customers - len(before)) <= 0.05 * len(before)
        together = len(now | before)
        assert abs(r.returning_customers - len(now & before)) <= (0.05 * together if together >= 100 else 0)


def test_planted_gaps_and_floods_stand_out(spark):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(i), 100 + i % 7, 2, 5, 0) for i in range(60) if i != 40]  # one day without a load
    rows[30] = (rows[30][0], 500, 10, 25, 0)
    rows[50] = (rows[50][0], 104, 60, 5, 0)  # mostly bad dates
    counts = spark.createDataFrame(rows, "load_day date, rows_loaded long, bad_date_rows long, missing_amount_rows long, orphan_rows long")
    found = arrivals.unusual_days(counts)
    unusual = {((r.load_day - start).days, r.measure) for r in found.where("is_unusual").collect()}
    assert unusual == {(30, "rows_loaded"), (40, "rows_loaded"), (51, "bad_date")}
    assert found.count() == 60 * 4 and found.where("usual is null").count() == 14 * 4
    assert rows_of(arrivals.unusual_days(counts.limit(0))) == []
