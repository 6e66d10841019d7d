"""Ready-to-run jobs over a folder of raw tables.

Each job takes a SparkSession and the folder that holds raw_orders.parquet,
raw_customers.parquet and raw_products.parquet, and returns a lazy DataFrame with the
job's result. Jobs that write tables put them in a fresh folder under the session's
shared work folder (see sources.storage.work_root) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import utc_day
from tidemark.operators import arrivals, audience, baskets, checks, enrichment, history, lines, marts, profiles, restatement, scores, staging, versions
from tidemark.plans import build, catalog, compare, incremental
from tidemark.plans.refresh import RefreshedBuild
from tidemark.plans.revenue_store import MonthlyRevenueStore
from tidemark.plans.steps import run_concurrently
from tidemark.rules import DEFAULT_RULES
from tidemark.schemas import MONTHLY_REVENUE_COLUMNS
from tidemark.sources import files, tables
from tidemark.sources.storage import Scratch, exists, fresh_folder, replace_table, stored

RULES = DEFAULT_RULES


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_orders(tables.raw_orders(spark, folder), RULES)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_orders(spark, folder)
    staged = staging.stage_orders(raw, RULES)
    return enrichment.enrich_orders(
        staged, tables.raw_customers(spark, folder), RULES, hot_source=raw.select("customer_id")
    )


def _sums(spark: SparkSession, folder: str, only_valid: bool = True) -> DataFrame:
    """Staged (or only valid) orders summed per customer, day and status."""
    orders = staging.dated_orders(tables.raw_orders(spark, folder), RULES)
    return enrichment.customer_sums(orders.where(staging.is_valid_order(RULES)) if only_valid else orders)


def _valid(spark: SparkSession, folder: str, only_valid: bool = True) -> DataFrame:
    """The same with the customer's country, joined after summing."""
    return enrichment.with_countries(_sums(spark, folder, only_valid), tables.raw_customers(spark, folder), RULES)


# ---------------------------------------------------------------- staging


def orders_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order row with dates and amount parsed; malformed text becomes null."""
    return staging.orders_typed(tables.raw_orders(spark, folder))


def order_date_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order row tagged invalid_date, future_date, old_date or null."""
    return staging.order_date_flag(tables.raw_orders(spark, folder), RULES)


def order_date_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw order rows dated inside the valid range, all versions kept."""
    return staging.order_date_filter(tables.raw_orders(spark, folder), RULES)


def orders_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every order, whatever its date, typed."""
    return staging.orders_dedup_latest(tables.raw_orders(spark, folder))


def orders_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected raw order row, unchanged, with its reason."""
    return staging.orders_quarantine(tables.raw_orders(spark, folder), RULES)


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged orders and the quarantine; return the staged table."""
    warehouse = build.Warehouse(fresh_folder(spark, "stage_orders"))
    staged, _ = build.stage_orders(spark, tables.raw_orders(spark, folder), warehouse, RULES)
    return staged


def null_amount_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders under each null-amount policy: drop, default to zero, flag."""
    return staging.null_amount_policies(_staged(spark, folder))


def near_zero_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with the flag for cancelled orders worth 0 to 0.01."""
    return staging.near_zero_cancelled(_staged(spark, folder), RULES)


def order_derived_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with their month and whether they count as revenue."""
    return staging.order_derived_fields(_staged(spark, folder), RULES)


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return staged customers."""
    warehouse = build.Warehouse(fresh_folder(spark, "stage_customers"))
    df = staging.stage_customers(tables.raw_customers(spark, folder))
    return build.publish(spark, df, warehouse, "staging", "stg_customers")


def customer_email_pick_one(spark: SparkSession, folder: str) -> DataFrame:
    """One customer per email address: the canonical one; customers without email stay."""
    return staging.customer_email_pick_one(tables.raw_customers(spark, folder))


def duplicate_email_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses shared by several customers, with members and canonical customer."""
    return staging.duplicate_email_groups(tables.raw_customers(spark, folder))


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return staged products."""
    warehouse = build.Warehouse(fresh_folder(spark, "stage_products"))
    df = staging.stage_products(tables.raw_products(spark, folder))
    return build.publish(spark, df, warehouse, "staging", "stg_products")


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return enriched orders."""
    warehouse = build.Warehouse(fresh_folder(spark, "enrich_orders"))
    df = _enriched(spark, folder).select(*enrichment.ENRICHED_COLUMNS)
    return build.publish(spark, df, warehouse, "intermediate", "int_orders_enriched")


# ---------------------------------------------------------------- marts and metrics


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue mart computed from raw tables, without writing it."""
    return marts.monthly_revenue(_valid(spark, folder)).select(*MONTHLY_REVENUE_COLUMNS)


def monthly_revenue_rebuild(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full rebuild: write the mart (replacing old contents), check its key, return it."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "monthly_revenue_rebuild"))
    return build.build_monthly_revenue(spark, _valid(spark, folder), warehouse)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Valid revenue and order count per country and day."""
    return marts.daily_revenue(_valid(spark, folder))


def rolling_revenue_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return 30-day rolling revenue per country and day."""
    warehouse = build.Warehouse(fresh_folder(spark, "rolling_revenue_30d"))
    df = marts.rolling_revenue(_valid(spark, folder), days=30)
    return build.publish(spark, df, warehouse, "marts", "fct_rolling_revenue_30d")


def mom_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return month-over-month growth per country."""
    warehouse = build.Warehouse(fresh_folder(spark, "mom_revenue_growth"))
    return build.publish(spark, marts.month_over_month(_valid(spark, folder)), warehouse, "marts", "fct_mom_revenue_growth")


def customer_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Each ordering customer's first valid order day and month."""
    return marts.customer_cohorts(_sums(spark, folder))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return cohort activity."""
    warehouse = build.Warehouse(fresh_folder(spark, "cohort_activity"))
    return build.publish(spark, marts.cohort_activity(_sums(spark, folder)), warehouse, "marts", "fct_cohort_activity")


def cohort_retention_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention per country, cohort month and months since."""
    return marts.cohort_retention_by_country(_valid(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per country from first-month and returning customers."""
    return marts.new_vs_returning_revenue(_valid(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime summary of each customer's valid orders."""
    return marts.customer_order_summary(_valid(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest valid revenue, ranked."""
    return marts.top_customers(_valid(spark, folder), n=100)


def status_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order counts and amounts per country, month and status."""
    return marts.status_mix_monthly(_valid(spark, folder, only_valid=False))


def refund_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded orders and amounts per country and month, and the refund rate."""
    return marts.refund_rate_monthly(_valid(spark, folder, only_valid=False))


def monthly_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with subtotals per country, per month and overall."""
    return marts.monthly_revenue_rollup(_valid(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of ordering customers per country and month."""
    return marts.monthly_active_customers(_valid(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ordering customers per country and month, from mergeable sketches."""
    return marts.approx_monthly_active_customers(_valid(spark, folder))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per country and month."""
    return marts.order_value_quantiles(enrichment.valid_orders(_enriched(spark, folder)))


def orphan_order_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Valid revenue per month that belongs to orders without a known customer."""
    return marts.orphan_order_impact(_valid(spark, folder))


def monthly_revenue_by_canonical_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with customers sharing an email counted as their canonical one."""
    raw_customers = tables.raw_customers(spark, folder)
    customers = staging.stage_customers(raw_customers)
    return marts.monthly_revenue_by_canonical_customer(_sums(spark, folder), customers, RULES, countries=raw_customers)


def mart_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row comparing the totals of the monthly mart, as stored, with the valid orders."""
    return marts.mart_consistency(monthly_revenue_rebuild(spark, folder), _sums(spark, folder))


# ---------------------------------------------------------------- profiles


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """How repeated orders changed between their oldest and newest versions."""
    return profiles.order_version_history(tables.raw_orders(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive versions, per (from, to) pair."""
    return profiles.status_transitions(tables.raw_orders(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that arrived more than 30 days after their last update."""
    return profiles.late_arrivals(tables.raw_orders(spark, folder), RULES)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw rows per load day and reason."""
    return profiles.quarantine_summary(tables.raw_orders(spark, folder), RULES)


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, staged and quarantined rows per load day, and whether each day balances."""
    return profiles.reconcile_row_counts(tables.raw_orders(spark, folder), RULES)


def product_catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category: counts, unusable prices and the price range."""
    return profiles.product_catalog_profile(tables.raw_products(spark, folder))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers that no staged order names."""
    return profiles.customers_without_orders(_staged(spark, folder), tables.raw_customers(spark, folder))


# ---------------------------------------------------------------- checks


def check_positive_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Check: staged amounts that are zero, negative or null (empty means pass)."""
    return checks.positive_amount(_staged(spark, folder), "total_amount")


def check_completed_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Check: completed staged orders without a positive amount."""
    return checks.completed_positive(_staged(spark, folder), RULES)


def check_no_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Check: order ids delivered more than once, with their row counts."""
    return checks.duplicate_orders(tables.raw_orders(spark, folder))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check: raw email values held by more than one customer."""
    return checks.duplicates(tables.raw_customers(spark, folder), ["email"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check: staged orders whose amount is null."""
    return checks.not_null(_staged(spark, folder), ["total_amount"]).select("order_id", "status", "total_amount")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Check: staged orders whose customer does not exist."""
    raw = tables.raw_orders(spark, folder)
    return checks.relationships(
        staging.stage_orders(raw, RULES),
        "customer_id",
        tables.raw_customers(spark, folder),
        "customer_id",
        hot_source=raw.select("customer_id"),
    ).select("order_id", "customer_id")


def quality_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the check suite over staged orders and the rebuilt mart; keep failing rows.

    Staged orders and the mart are written first, so every check reads tables instead
    of recomputing the deduplication. Returns the report, one row per check; the run
    has failed when any check at severity 'error' did not pass.
    """
    warehouse = build.Warehouse(fresh_folder(spark, "quality_check_run"))
    raw_customers = tables.raw_customers(spark, folder)
    staged, _ = build.stage_orders(spark, tables.raw_orders(spark, folder), warehouse, RULES)
    enriched = enrichment.enrich_orders(staged, raw_customers, RULES, hot_source=staged.select("customer_id"))
    mart = build.publish(spark, marts.monthly_revenue(enrichment.valid_orders(enriched)), warehouse, "marts", "fct_monthly_revenue")
    return build.run_check_suite(spark, staged, raw_customers, mart, warehouse)


DECLARED_CHECKS = (
    checks.Declaration("order_amount_positive", "positive_amount", "stage_orders", ("total_amount",)),
    checks.Declaration("product_price_positive", "positive_amount", "stage_products", ("unit_price",)),
    checks.Declaration("order_line_unique", "unique", "raw_order_lines", ("order_id", "line_number")),
    checks.Declaration("customer_country_filled", "not_null", "raw_customers", ("country",)),
    checks.Declaration("line_order_exists", "relationships", "raw_order_lines", ("order_id",), parent=("raw_orders", "order_id")),
    checks.Declaration("line_product_exists", "relationships", "raw_order_lines", ("product_id",), parent=("raw_products", "product_id")),
    checks.Declaration(
        "change_customer_exists", "relationships", "raw_customer_changes", ("customer_id",), "warn", ("raw_customers", "customer_id")
    ),
)


def declared_checks_run(
    spark: SparkSession,
    folder: str,
    declarations: Sequence[checks.Declaration] = DECLARED_CHECKS,
    target: str | None = None,
    own_kinds: Mapping[str, Callable[[checks.Tables, checks.Declaration], DataFrame]] | None = None,
) -> DataFrame:
    """Run declared checks over the raw and staged tables; one report row per check.

    own_kinds adds kinds of check: functions that return the rows violating a declaration. Failing rows and the run's verdict are kept in the target folder.
    """
    raw = {
        "raw_orders": tables.raw_orders(spark, folder),
        "raw_order_lines": tables.raw_order_lines(spark, folder),
        "raw_customers": tables.raw_customers(spark, folder),
        "raw_customer_changes": tables.raw_customer_changes(spark, folder),
        "raw_products": tables.raw_products(spark, folder),
    }
    staged = {
        "stage_orders": staging.stage_orders(raw["raw_orders"], RULES),
        "stage_products": staging.stage_products(raw["raw_products"]),
        "stage_customers": staging.stage_customers(raw["raw_customers"]),
    }
    suite = checks.declared_checks(raw | staged, declarations, own_kinds)
    return build.run_checks(spark, suite, build.Warehouse(target or fresh_folder(spark, "declared_checks")))


# ---------------------------------------------------------------- order lines


def _staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.stage_order_lines(tables.raw_order_lines(spark, folder), tables.raw_products(spark, folder), RULES)


def stage_order_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write staged order lines and the quarantined raw lines; return the staged table."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "stage_order_lines"))
    build.publish(spark, lines.quarantined_lines(tables.raw_order_lines(spark, folder)), warehouse, "staging", "lines_quarantine")
    return build.publish(spark, _staged_lines(spark, folder), warehouse, "staging", "stg_order_lines")


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and orders per product category and month."""
    return lines.revenue_by_category(_staged_lines(spark, folder), lines.valid_order_amounts(tables.raw_orders(spark, folder), RULES))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders whose amount doesn't agree with their lines."""
    valid = lines.valid_order_amounts(tables.raw_orders(spark, folder), RULES)
    return lines.order_total_reconciliation(_staged_lines(spark, folder), valid)


def products_bought_together(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write and return the pairs of products that valid orders hold together, and their lift."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "products_bought_together"))
    valid = lines.valid_order_amounts(tables.raw_orders(spark, folder), RULES)
    products = lines.usable_products(tables.raw_order_lines(spark, folder))
    with Scratch(spark) as scratch:
        held = scratch.keep(baskets.basket_products(products, valid), "baskets")
        return build.publish(spark, baskets.products_bought_together(held), warehouse, "marts", "product_pairs")


# ---------------------------------------------------------------- periods and arrivals

# The last days of the periods that the audience job reports.
AUDIENCE_FROM, AUDIENCE_TO = dt.date(2024, 2, 29), dt.date(2024, 3, 31)


def active_customers_any_period(spark: SparkSession, folder: str, target: str | None = None, days: int = 30) -> DataFrame:
    """Store customer sketches per country and day; report from them the customers of every
    period of `days` days, those of the period before, and those in both."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "audience"))
    sketches = build.publish(spark, audience.audience_days(_valid(spark, folder)), warehouse, "marts", "audience_days")
    return audience.active_customers(sketches, AUDIENCE_FROM, AUDIENCE_TO, days)


def unusual_load_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which deliveries were missing, unusually large or small, or unusually faulty."""
    counts = arrivals.defect_counts(tables.raw_orders(spark, folder), tables.raw_customers(spark, folder), RULES)
    return arrivals.unusual_days(counts)


# ---------------------------------------------------------------- history


def customer_history_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write and return the dated history of every customer's country."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "customer_history"))
    df = history.customer_history(tables.raw_customers(spark, folder), tables.raw_customer_changes(spark, folder))
    return build.publish(spark, df, warehouse, "staging", "customer_history")


def customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the country each customer had on the day of the order."""
    versions_of = history.customer_history(tables.raw_customers(spark, folder), tables.raw_customer_changes(spark, folder))
    return marts.monthly_revenue(history.with_countries_then(_sums(spark, folder), versions_of, RULES))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as it was known at every month-end close."""
    return restatement.revenue_restatement(tables.raw_orders(spark, folder), RULES)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return scores.value_scores(stored(scores.customer_values(_sums(spark, folder), RULES), "customer_values"))


# ---------------------------------------------------------------- loading, export, full build


def ingest_raw_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load landed orders into the raw layer under the fixed all-text schema."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "ingest_raw_orders"))
    df, _ = files.ingest(
        spark,
        tables.table_path(folder, "raw_orders"),
        schemas.RAW_ORDERS,
        warehouse.path("raw", "orders"),
        load_log=warehouse.path("raw", "load_log"),
    )
    return df


def ingest_raw_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the customer file into the raw layer under the fixed all-text schema."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "ingest_raw_customers"))
    df, _ = files.ingest(
        spark,
        tables.table_path(folder, "raw_customers"),
        schemas.RAW_CUSTOMERS,
        warehouse.path("raw", "customers"),
        load_log=warehouse.path("raw", "load_log"),
    )
    return df


def ingest_raw_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the product file into the raw layer under the fixed all-text schema."""
    warehouse = build.Warehouse(target or fresh_folder(spark, "ingest_raw_products"))
    df, _ = files.ingest(
        spark,
        tables.table_path(folder, "raw_products"),
        schemas.RAW_PRODUCTS,
        warehouse.path("raw", "products"),
        load_log=warehouse.path("raw", "load_log"),
    )
    return df


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export staged orders as headed CSV files and return them read back as text."""
    target = fresh_folder(spark, "orders_csv")
    files.export_csv(files.orders_as_text(_staged(spark, folder)), target, files.EXPORT_COLUMNS)
    text = schemas.T.StructType([schemas.T.StructField(c, schemas.S) for c in files.EXPORT_COLUMNS])
    return files.read_landed(spark, target, text, "csv", multi_line=True)


def full_build_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole build into a fresh warehouse and return the monthly mart.

    The check verdict is written with the build (checks/run_status); failing error
    checks mark the run failed there instead of discarding the built mart.
    """
    warehouse = build.Warehouse(fresh_folder(spark, "full_build"))
    result = build.full_build(
        spark,
        tables.table_path(folder, "raw_orders"),
        tables.table_path(folder, "raw_customers"),
        tables.table_path(folder, "raw_products"),
        warehouse,
        RULES,
        fail_on_error=False,
    )
    return result.mart


def build_catalog_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish every layer under names that SQL can query, and describe and profile it.

    Until the folder has its tables, all relations are published empty.
    """
    names = {"orders": "raw_orders", "customers": "raw_customers", "products": "raw_products"}
    stored = {}
    if all(exists(spark, tables.table_path(folder, name)) for name in names.values()):
        warehouse = build.Warehouse(target or fresh_folder(spark, "catalog"))
        for relation, name in names.items():
            path = tables.table_path(folder, name)
            stored[relation], _ = files.ingest(spark, path, catalog.RAW_SCHEMAS[relation], warehouse.path("raw", relation))
        stored["fct_monthly_revenue"] = build.build_monthly_revenue(spark, _valid(spark, folder), warehouse)
    catalog.publish_build(spark, stored, RULES)
    return catalog.describe_build(spark)


# ---------------------------------------------------------------- incremental processing

# Loads before this instant form the first batch of the two-batch jobs; the rest the second.
SECOND_BATCH_FROM = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _two_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    raw = tables.raw_orders(spark, folder)
    first = F.col("loaded_at") < F.lit(SECOND_BATCH_FROM)
    return raw.where(first), raw.where(~first)


def incremental_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the second batch new or changed since the first batch's high-water mark."""
    first, second = _two_batches(spark, folder)
    return incremental.changed_rows(second, staging.stage_orders(first, RULES), RULES.lookback_days)


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append batch 1, batch 2 and batch 2 again to a change log; return the log."""
    first, second = _two_batches(spark, folder)
    log = fresh_folder(spark, "order_change_log")
    incremental.append_new(spark, first, log)
    incremental.append_new(spark, second, log)
    return incremental.append_new(spark, second, log)


def incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge batch 2 into the newest-version state of batch 1; write and return it typed."""
    first, second = _two_batches(spark, folder)
    target = fresh_folder(spark, "order_state")
    state = build.publish(
        spark, versions.newest_versions(first), build.Warehouse(target), "state", "v1"
    )
    merged = build.publish(
        spark, incremental.merge_latest(state, second), build.Warehouse(target), "state", "v2"
    )
    return staging.orders_typed(merged)


def refresh_build_run(spark: SparkSession, folder: str, target: str | None = None, full: bool = False) -> DataFrame:
    """Bring the stored build in `target` up to date and return its monthly mart.

    The first run takes the customer file and what was loaded before SECOND_BATCH_FROM, the
    second the rest. Runs that the build has had are skipped. With `full`, the whole build is
    made anew from all rows.
    """
    orders, changes = tables.raw_orders(spark, folder), tables.raw_customer_changes(spark, folder)
    customers = tables.raw_customers(spark, folder)
    stored = RefreshedBuild(spark, target or fresh_folder(spark, "refreshed_build"), RULES)
    if full:
        stored.refresh(orders, customers, changes, f"full-{uuid.uuid4().hex}", full=True)
        return stored.mart()
    early = F.col("loaded_at") < F.lit(SECOND_BATCH_FROM)
    stored.refresh(orders.where(early), customers, changes.where(early), "first")
    stored.refresh(orders.where(~early), customers.limit(0), changes.where(~early), "second")
    return stored.mart()


# Landing files withdrawn unless told otherwise: all with a row loaded in this week.
FAULTY_LOADS = (dt.date(2024, 2, 12), dt.date(2024, 2, 18))


def withdraw_files_run(spark: SparkSession, folder: str, target: str | None = None, source_files: Sequence[str] | None = None) -> DataFrame:
    """Take landing files back out of the stored build in `target`; return each month's revenue before and after.

    A target without a build first gets one of all raw orders.
    """
    orders = tables.raw_orders(spark, folder)
    existing = RefreshedBuild(spark, target or fresh_folder(spark, "withdrawn_build"), RULES)
    if not existing.tables.runs:
        existing.refresh(orders, tables.raw_customers(spark, folder), tables.raw_customer_changes(spark, folder).limit(0), "first")
    if source_files is None:
        names = orders.where(utc_day("loaded_at").between(*map(F.lit, FAULTY_LOADS))).select("source_file").distinct()
    else:
        names = spark.createDataFrame([(name,) for name in source_files], "source_file string")
    before = existing.mart()
    existing.withdraw(names)
    return marts.revenue_before_and_after(before, existing.mart())


# The older of the two builds that compare_builds makes holds what was loaded before this instant.
OLD_BUILD_BEFORE = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def compare_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Store enriched orders as of OLD_BUILD_BEFORE and as of now; return every difference."""
    raw, customers = tables.raw_orders(spark, folder), tables.raw_customers(spark, folder)
    root = fresh_folder(spark, "compared_builds")
    builds = {f"{root}/old": raw.where(F.col("loaded_at") < F.lit(OLD_BUILD_BEFORE)), f"{root}/new": raw}

    def store(path: str, rows: DataFrame) -> None:
        enriched = enrichment.enrich_orders(staging.stage_orders(rows, RULES), customers, RULES, hot_source=rows.select("customer_id"))
        compare.store_build(enriched, "order_id", path)

    run_concurrently(*(partial(store, path, rows) for path, rows in builds.items()))
    return compare.compare_builds(spark, *builds, "order_id")


DAYS_AT_ONCE = 31


def monthly_revenue_incremental(spark: SparkSession, folder: str, target: str | None = None, full_refresh: bool = False) -> DataFrame:
    """Bring the mart in `target` up to date, one batch per load day, in order.

    With full_refresh, the mart is rebuilt from all rows at once instead.

    Days that the mart already holds are skipped, so a run after a crash or on the next day
    continues where the last one ended. The newest of them is taken in again, since more of
    its rows may have landed, and revenue moves to the countries that customers have by now.
    Without a target the mart is built from nothing.

    Days that have piled up are taken in DAYS_AT_ONCE at a time, each as its own batch. Their
    rows are selected by a loaded_at range that the Parquet scan can use to skip data; the load
    days themselves are the only values collected.
    """
    raw = tables.raw_orders(spark, folder)
    store = MonthlyRevenueStore(
        spark, target or fresh_folder(spark, "monthly_revenue_incremental"), tables.raw_customers(spark, folder), RULES
    )
    days = [r[0] for r in raw.select(utc_day("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    if full_refresh:
        store.full_refresh(raw, days[-1].isoformat() if days else "")
        return store.mart()
    through = store.refreshed_through()
    newest = max((d for d in days if store.is_done(d.isoformat()) or d.isoformat() <= through), default=None)
    def loaded(first: dt.date, last: dt.date) -> DataFrame:
        start, end = (dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc) for d in (first, last + dt.timedelta(days=1)))
        return raw.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))

    if newest:
        store.apply_batch(loaded(newest, newest), f"{newest.isoformat()}-again-{uuid.uuid4().hex}")
    missing = days if newest is None else [d for d in days if d > newest]
    for i in range(0, len(missing), DAYS_AT_ONCE):
        some = missing[i : i + DAYS_AT_ONCE]
        store.apply_batches(loaded(some[0], some[-1]), utc_day("loaded_at").cast("string"), [d.isoformat() for d in some])
    if newest:
        store.update_countries(f"countries-{uuid.uuid4().hex}")
    return store.mart()


# Months recomputed by the backfill job unless told otherwise.
BACKFILL_MONTHS = ["2024-02", "2024-03"]


def backfill_months(spark: SparkSession, folder: str, months: Sequence[str] = BACKFILL_MONTHS) -> DataFrame:
    """Rebuild the mart, then recompute the chosen months; return the whole mart."""
    mart_path = build.Warehouse(fresh_folder(spark, "backfill")).path("marts", "fct_monthly_revenue")
    valid = _valid(spark, folder)
    replace_table(marts.monthly_revenue(valid).select(*MONTHLY_REVENUE_COLUMNS), mart_path, ("year_month",))
    incremental.backfill_months(spark, mart_path, valid, list(months))
    return incremental.read_mart(spark, mart_path)
