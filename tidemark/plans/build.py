"""The full build: raw layer, staging, enrichment, marts, then the check suite.

Every step writes its table before the next step reads it back, so each step starts
only after its inputs are written, and each written table is a cut in the lineage
that a lost executor never has to recompute past.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import checks, enrichment, marts, staging, versions
from tidemark.rules import DEFAULT_RULES, Rules
from tidemark.plans.steps import run_concurrently
from tidemark.sources import files
from tidemark.sources.storage import Scratch, replace_table


@dataclass(frozen=True)
class Warehouse:
    """Locations of the layered tables under one root folder."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)


def publish(
    spark: SparkSession, df: DataFrame, warehouse: Warehouse, layer: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write df as table layer/name, replacing old contents, and return the written table."""
    path = warehouse.path(layer, name)
    replace_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def stage_orders(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Write staged orders and the quarantine; staged plus quarantined rows equal raw rows.

    The distinct raw rows, marked with their copies and whether they are their order's
    newest version, are written once; both outputs are derived from that table, so the
    deduplication runs once. It is removed again at the end. Rows are counted as they are written.
    """
    raw_rows, staged_rows, quarantined_rows = Observation(), Observation(), Observation()
    count = F.count(F.lit(1)).alias("rows")
    with Scratch(spark) as scratch:
        marked = versions.marked_versions(raw).observe(raw_rows, F.sum("copies").alias("rows"))
        marked = scratch.keep(marked, "order_versions")
        staged = staging.staged_from_marked(marked, rules).observe(staged_rows, count)
        quarantine = staging.quarantine_from_marked(marked, rules).observe(quarantined_rows, count)
        staged_t, quarantine_t = run_concurrently(
            lambda: publish(spark, staged, warehouse, "staging", "stg_orders"),
            lambda: publish(spark, quarantine, warehouse, "staging", "orders_quarantine"),
        )
    n_raw, n_staged, n_quarantined = (o.get.get("rows") or 0 for o in (raw_rows, staged_rows, quarantined_rows))
    if n_raw != n_staged + n_quarantined:
        raise checks.ChecksFailed(f"staging lost rows: {n_raw} raw, {n_staged} staged, {n_quarantined} quarantined")
    return staged_t, quarantine_t


def assert_mart_key(mart: DataFrame) -> None:
    """Fail when the mart key (country, year_month) repeats or is null."""
    report = checks.check_report(
        [
            checks.Check("mart_key_unique", lambda: checks.duplicates(mart, ["country", "year_month"])),
            checks.Check("mart_key_not_null", lambda: checks.not_null(mart, ["country", "year_month"])),
        ]
    )
    failed = checks.failed_error_checks(report).collect()
    if failed:
        raise checks.ChecksFailed(f"monthly revenue mart key broken: {failed}")


def build_monthly_revenue(
    spark: SparkSession, valid: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the monthly revenue mart (partitioned by month), then check its key."""
    mart = publish(
        spark,
        marts.monthly_revenue(valid).select(*schemas.MONTHLY_REVENUE_COLUMNS),
        warehouse,
        "marts",
        "fct_monthly_revenue",
        partition_by=("year_month",),
    )
    assert_mart_key(mart)
    return mart


@dataclass
class BuildResult:
    """What a full build wrote, and the verdict of its check suite."""

    warehouse: Warehouse
    mart: DataFrame
    report: DataFrame
    passed: bool


def full_build(
    spark: SparkSession,
    orders_source: str,
    customers_source: str,
    products_source: str,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    fmt: str = "parquet",
    fail_on_error: bool = True,
) -> BuildResult:
    """Load raw files, stage, enrich, build every mart, then run the check suite.

    The report and the failing rows of each check are written next to the marts. A
    failing check at severity 'error' marks the run failed: with fail_on_error it
    raises ChecksFailed after everything is written; otherwise the result says so.
    """
    log = warehouse.path("raw", "load_log")
    (raw_orders, _), (raw_customers, _), (raw_products, _) = run_concurrently(
        lambda: files.ingest(spark, orders_source, schemas.RAW_ORDERS, warehouse.path("raw", "orders"), fmt, log),
        lambda: files.ingest(spark, customers_source, schemas.RAW_CUSTOMERS, warehouse.path("raw", "customers"), fmt, log),
        lambda: files.ingest(spark, products_source, schemas.RAW_PRODUCTS, warehouse.path("raw", "products"), fmt, log),
    )

    (staged, _), _, _ = run_concurrently(
        lambda: stage_orders(spark, raw_orders, warehouse, rules),
        lambda: publish(spark, staging.stage_customers(raw_customers), warehouse, "staging", "stg_customers"),
        lambda: publish(spark, staging.stage_products(raw_products), warehouse, "staging", "stg_products"),
    )

    enriched = publish(
        spark,
        enrichment.enrich_orders(staged, raw_customers, rules).select(*enrichment.ENRICHED_COLUMNS),
        warehouse,
        "intermediate",
        "int_orders_enriched",
    )
    valid = enrichment.valid_orders(enriched)
    mart, _, _, _ = run_concurrently(
        lambda: build_monthly_revenue(spark, valid, warehouse),
        lambda: publish(spark, marts.rolling_revenue(valid, 30), warehouse, "marts", "fct_rolling_revenue_30d"),
        lambda: publish(spark, marts.month_over_month(valid), warehouse, "marts", "fct_mom_revenue_growth"),
        lambda: publish(spark, marts.cohort_activity(valid), warehouse, "marts", "fct_cohort_activity"),
    )

    report = run_check_suite(spark, staged, raw_customers, mart, warehouse)
    passed = checks.failed_error_checks(report).isEmpty()
    if fail_on_error and not passed:
        raise checks.ChecksFailed("error checks failed; see the checks layer for the failing rows")
    return BuildResult(warehouse, mart, report, passed)


def standard_checks(staged: DataFrame, raw_customers: DataFrame, mart: DataFrame, rules: Rules = DEFAULT_RULES):
    """The suite run after every build, with the failing rows each check returns."""
    return [
        checks.Check("mart_key_unique", lambda: checks.duplicates(mart, ["country", "year_month"])),
        checks.Check("mart_key_not_null", lambda: checks.not_null(mart, ["country", "year_month"])),
        checks.Check(
            "orders_have_customer", lambda: checks.relationships(staged, "customer_id", raw_customers, "customer_id")
        ),
        checks.Check("completed_amount_positive", lambda: checks.completed_positive(staged, rules)),
        checks.Check("no_duplicate_orders", lambda: checks.duplicate_orders(staged)),
    ]


def run_check_suite(
    spark: SparkSession, staged: DataFrame, raw_customers: DataFrame, mart: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    """Run the suite; with a warehouse, keep each check's failing rows, the report and the
    run's verdict (checks/run_status) there."""
    suite = standard_checks(staged, raw_customers, mart)
    return checks.check_report(suite) if warehouse is None else run_checks(spark, suite, warehouse)


def run_checks(spark: SparkSession, suite: list[checks.Check], warehouse: Warehouse) -> DataFrame:
    """Run any suite and return its report. The failing rows of each check, the report and
    the verdict, which only checks at severity 'error' can fail, are kept in the warehouse."""
    failing = run_concurrently(
        *[
            (lambda check=check: publish(spark, check.violations(), warehouse, "checks", f"failures_{check.name}"))
            for check in suite
        ]
    )
    kept = [checks.Check(c.name, lambda rows=rows: rows, c.severity) for c, rows in zip(suite, failing)]
    report = publish(spark, checks.check_report(kept), warehouse, "checks", "report")
    # The run's verdict: failed when any check at severity 'error' found violations.
    verdict = report.agg(
        F.coalesce(F.min(F.when(F.col("severity") == "error", F.col("passed"))), F.lit(True)).alias("run_passed")
    )
    publish(spark, verdict, warehouse, "checks", "run_status")
    return report
