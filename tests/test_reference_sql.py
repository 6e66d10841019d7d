"""Every job with reference SQL returns exactly what that SQL states.

Run over the small tables and over the odd tables (nulls, repeated rows, repeated
keys), so cleaning steps are tested on input that actually needs cleaning.
"""

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import reference_sql
from tidemark.sources import tables

from conftest import data_dir
from helpers import TABLES, assert_matches_sql, duck

# Takes one batch per load day, hundreds in these tables; tested below on some of the days.
DAY_BY_DAY = "monthly_revenue_incremental"
JOBS = [n for n in reference_sql.available() if hasattr(jobs, n) and n != DAY_BY_DAY]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_day_by_day_job_matches_reference_sql(spark, scratch, folder):
    """Every tenth load day; a first run over the early ones, a second over all of them."""
    given, early, late = data_dir(folder), f"{scratch}/early", f"{scratch}/late"
    orders = tables.raw_orders(spark, given).where(F.dayofyear("loaded_at") % 10 == 5)
    for path, rows in ((early, orders.where("loaded_at < '2024-03-01'")), (late, orders)):
        rows.write.parquet(tables.table_path(path, "raw_orders"))
        for name in ("raw_customers", "raw_products", "raw_order_lines", "raw_customer_changes"):
            spark.read.parquet(tables.table_path(given, name)).write.parquet(tables.table_path(path, name))
    sql = reference_sql.statement(DAY_BY_DAY)
    for path, options in ((early, {}), (late, {}), (late, {"full_refresh": True}), (late, {})):
        mart = jobs.monthly_revenue_incremental(spark, path, f"{scratch}/store", **options)
        con = duck()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet/*.parquet')")
        assert_matches_sql(mart, con, sql)
