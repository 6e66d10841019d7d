"""Hand-computed results on the hand-written shop data."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import checks, enrichment, marts, profiles, staging

import fixtures
from helpers import rows_of


def _valid(spark, batches=(1, 2)):
    staged = staging.stage_orders(fixtures.raw_orders(spark, batches))
    return enrichment.valid_orders(enrichment.enrich_orders(staged, fixtures.raw_customers(spark)))


def _monthly(spark, batches):
    mart = marts.monthly_revenue(_valid(spark, batches))
    return {(r.country, r.year_month): (r.total_revenue, r.order_count) for r in mart.collect()}


def test_monthly_revenue_after_each_batch(spark):
    assert _monthly(spark, (1,)) == {
        ("JP", "2024-01"): (25.0, 1),
        ("JP", "2024-02"): (80.0, 1),
        ("UNKNOWN", "2024-03"): (30.0, 1),
        ("US", "2024-01"): (170.0, 3),
        ("US", "2024-03"): (255.0, 1),
    }
    assert _monthly(spark, (1, 2)) == {
        ("JP", "2024-03"): (40.0, 2),
        ("UNKNOWN", "2024-03"): (30.0, 1),
        ("US", "2024-01"): (170.0, 3),
        ("US", "2024-03"): (255.0, 1),
    }


def test_staging_and_quarantine_partition_the_raw_rows(spark):
    raw = fixtures.raw_orders(spark)
    staged, quarantine = staging.stage_orders_with_quarantine(raw)
    assert sorted(r.order_id for r in staged.collect()) == [
        "o01", "o02", "o03", "o04", "o08", "o09", "o10", "o11", "o12", "o13", "o14"
    ]
    reasons = sorted((r.order_id, r.reason) for r in quarantine.collect())
    assert reasons == [
        ("o03", "superseded"),
        ("o04", "superseded"),
        ("o05", "invalid_date"),
        ("o06", "future_date"),
        ("o07", "old_date"),
        ("o13", "superseded"),
    ]
    loser = quarantine.where("order_id = 'o03'").collect()[0]
    assert loser.total_amount == "10.00"
    assert staged.count() + quarantine.count() == raw.count()


def test_amount_flags(spark):
    staged = {r.order_id: r for r in staging.stage_orders(fixtures.raw_orders(spark)).collect()}
    assert staged["o08"].is_amount_missing and staged["o08"].total_amount is None
    assert staged["o09"].is_near_zero_cancelled
    assert not staged["o10"].is_near_zero_cancelled


def test_duplicate_emails(spark):
    customers = {r.customer_id: r for r in staging.stage_customers(fixtures.raw_customers(spark)).collect()}
    assert customers["c1"].is_duplicate_email and customers["c2"].is_duplicate_email
    assert customers["c1"].canonical_customer_id == "c2" == customers["c2"].canonical_customer_id
    assert not customers["c4"].is_duplicate_email and customers["c4"].email_key is None
    assert customers["c5"].canonical_customer_id == "c5"
    kept = sorted(r.customer_id for r in staging.customer_email_pick_one(fixtures.raw_customers(spark)).collect())
    assert kept == ["c2", "c3", "c4", "c5"]


def test_rolling_revenue_uses_calendar_days(spark):
    rolling = marts.rolling_revenue(_valid(spark), 30).where("country = 'US'")
    got = {r.order_date: r.rolling_revenue for r in rolling.collect()}
    assert got == {
        dt.date(2024, 1, 1): 100.0,
        dt.date(2024, 1, 30): 150.0,
        dt.date(2024, 1, 31): 70.0,
        dt.date(2024, 3, 31): 255.0,
    }


def test_month_over_month_does_not_bridge_gaps(spark):
    growth = {(r.country, r.year_month): r.growth_pct for r in marts.month_over_month(_valid(spark, (1,))).collect()}
    assert growth[("JP", "2024-02")] == 220.0
    assert growth[("US", "2024-03")] is None
    assert growth[("JP", "2024-01")] is None


def test_cohort_activity(spark):
    cells = {
        (r.cohort_month, r.months_since): (r.active_customers, r.order_count, r.total_revenue, r.cohort_size)
        for r in marts.cohort_activity(_valid(spark)).collect()
    }
    assert cells == {
        ("2024-01", 0): (2, 3, 170.0, 2),
        ("2024-01", 2): (1, 1, 255.0, 2),
        ("2024-03", 0): (2, 3, 70.0, 2),
    }


def test_checks_find_violations(spark):
    raw = fixtures.raw_orders(spark)
    staged = staging.stage_orders(raw)
    assert sorted(rows_of(checks.positive_amount(staged, "total_amount")), key=str) == [(0.0,), (None,)]
    assert [r.order_id for r in checks.completed_positive(staged).collect()] == ["o10"]
    orphans = checks.relationships(staged, "customer_id", fixtures.raw_customers(spark), "customer_id")
    assert [r.order_id for r in orphans.collect()] == ["o11"]
    dups = sorted(r.order_id for r in checks.duplicate_orders(raw).collect())
    assert dups == ["o03", "o04", "o13"]


def test_checks_pass_on_clean_input(spark):
    staged = staging.stage_orders(fixtures.raw_orders(spark)).where(F.col("order_id").isin("o01", "o02", "o12"))
    assert checks.positive_amount(staged, "total_amount").isEmpty()
    assert checks.completed_positive(staged).isEmpty()
    assert checks.duplicate_orders(staged).isEmpty()
    assert checks.relationships(staged, "customer_id", fixtures.raw_customers(spark), "customer_id").isEmpty()


def test_new_and_returning_customers(spark):
    got = {tuple(r) for r in marts.new_vs_returning_revenue(_valid(spark)).collect()}
    assert got == {
        ("US", "2024-01", 170.0, 0.0, 2, 0),
        ("US", "2024-03", 0.0, 255.0, 0, 1),
        ("JP", "2024-03", 40.0, 0.0, 1, 0),  # the order in February was refunded
        ("UNKNOWN", "2024-03", 30.0, 0.0, 1, 0),
    }


def test_revenue_moves_to_the_canonical_customer(spark):
    raw = fixtures.raw_customers(spark)
    mart = marts.monthly_revenue_by_canonical_customer(_valid(spark), staging.stage_customers(raw), countries=raw)
    assert {(r.country, r.year_month): (r.total_revenue, r.order_count) for r in mart.collect()} == {
        ("JP", "2024-01"): (120.0, 2),  # c1 shares an address with c2, who signed up first
        ("JP", "2024-03"): (295.0, 3),
        ("US", "2024-01"): (50.0, 1),
        ("UNKNOWN", "2024-03"): (30.0, 1),
    }


def test_how_repeated_orders_changed(spark):
    history = {r.order_id: tuple(r)[1:] for r in profiles.order_version_history(fixtures.raw_orders(spark)).collect()}
    assert history == {
        "o03": (2, 1, "completed", "completed", False, False, Decimal("10.00")),
        "o04": (2, 2, "completed", "refunded", True, False, Decimal("0.00")),
        "o13": (2, 2, "shipped", "shipped", False, True, Decimal("0.00")),
    }


def test_every_load_day_balances(spark):
    days = {tuple(r) for r in profiles.reconcile_row_counts(fixtures.raw_orders(spark)).collect()}
    assert days == {(dt.date(2024, 2, 15), 14, 8, 6, True), (dt.date(2024, 4, 6), 3, 3, 0, True)}


def test_catalogue_profile(spark):
    products = spark.createDataFrame(fixtures.PRODUCTS, schemas.RAW_PRODUCTS)
    assert {tuple(r) for r in profiles.product_catalog_profile(products).collect()} == {
        ("Sports", 1, 1, 0, 42.5, 42.5, 42.5),
        ("Home", 4, 1, 3, 2000.0, 2000.0, 2000.0),
        ("UNKNOWN", 2, 0, 2, None, None, None),
    }
