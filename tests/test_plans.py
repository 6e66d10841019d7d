"""Physical plans stay on the JVM, avoid cartesian products, and push work to the scan."""

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import arrivals, lines, staging, versions
from tidemark.sources import tables

from conftest import data_dir

PLANNED = [
    "orders_dedup_latest",
    "orders_quarantine",
    "monthly_revenue",
    "rolling_revenue_30d",
    "cohort_activity",
    "monthly_revenue_by_canonical_customer",
    "reconcile_row_counts",
    "customers_without_orders",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{banned} in plan of {name}"


@pytest.mark.parametrize("name", ["quarantine_summary", "reconcile_row_counts"])
def test_daily_counts_shuffle_each_order_once(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning(order_id") == 1


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.check_no_duplicate_orders(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:string>" in plan


def test_shuffle_join_partitions_by_the_salted_key(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.order_value_quantiles(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(_join_key" in plan


def test_monthly_mart_reads_each_table_once_and_only_what_it_needs(spark):
    plan = _plan(jobs.monthly_revenue(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 2
    assert "currency" not in plan
    assert "_join_key" not in plan


def test_versions_of_an_order_are_combined_before_they_are_shuffled(spark):
    plan = _plan(jobs.orders_dedup_latest(spark, data_dir("sf0.001")))
    # Read upwards from the scan: an aggregate comes before the first exchange.
    steps = [line for line in reversed(plan.splitlines()) if "Aggregate" in line or "Exchange" in line]
    assert "Aggregate" in steps[0]


@pytest.mark.parametrize("name", ["check_not_null", "check_completed_positive", "check_positive_amount", "incremental_changes"])
def test_staging_ranks_only_orders_that_may_have_several_rows(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).splitlines()
    ranked = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(order_id" in line)
    assert any("Filter" in line and "getbit" in line for line in plan[ranked:])


def test_only_lines_that_may_be_repeated_are_compared(spark):
    raw = tables.raw_order_lines(spark, data_dir("sf0.001"))
    plan = _plan(lines.quarantined_lines(raw)).splitlines()
    compared = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(order_id" in line)
    assert any("Filter" in line and "getbit" in line for line in plan[compared:])


def test_superseded_rows_are_found_without_a_join(spark):
    # Made-up orders: 1 arrives twice and replaces its stored version, 2 is a repeat of what is stored, 3 is new.
    def raw(*rows):
        names = "order_id string, status string, updated_at string"
        rest = ("customer_id", "order_date", "total_amount", "currency", "source_file")
        df = spark.createDataFrame(rows, names)
        return df.select("*", *(F.lit(None).cast("string").alias(c) for c in rest), F.lit(None).cast("timestamp").alias("loaded_at"))

    arriving = raw(("1", "shipped", "2024-01-02"), ("1", "shipped", "2024-01-02"), ("2", "pending", "2024-01-01"), ("3", "pending", "2024-01-01"))
    stored = raw(("1", "pending", "2024-01-01"), ("2", "pending", "2024-01-01"))
    newest = versions.newest_versions(arriving.unionByName(stored)).select("order_id", versions.row_struct().alias("row"))
    touched = newest.join(stored.select("order_id", versions.row_struct().alias("before")), "order_id", "left").localCheckpoint()
    lost = staging.superseded_rows(arriving, touched)
    assert "Join" not in _plan(lost)
    assert sorted((r.order_id, r.status) for r in lost.collect()) == [("1", "pending"), ("1", "shipped"), ("2", "pending")]


def test_defects_are_counted_before_customers_are_looked_up(spark):
    folder = data_dir("sf0.001")
    plan = _plan(arrivals.defect_counts(tables.raw_orders(spark, folder), tables.raw_customers(spark, folder)))
    # Read upwards from the scan of the orders.
    steps = [line for line in reversed(plan.splitlines()) if "Aggregate" in line or "Join" in line]
    assert plan.count("Join") == 1 and "Aggregate" in steps[0]
