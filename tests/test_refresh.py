"""A refreshed build equals a full one, however its rows are split between runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import jobs, schemas
from tidemark.operators import enrichment, history, marts, staging
from tidemark.plans.refresh import RefreshedBuild
from tidemark.sources import snapshots, tables
from tidemark.sources.storage import Scratch

import fixtures
from conftest import data_dir
from helpers import assert_same_rows, rows_of

TABLES = ("monthly_revenue", "rolling_revenue", "revenue_growth", "cohort_activity")


def _full_build(orders, customers, changes):
    """What every stored table must hold, computed without a stored build."""
    countries = history.customer_history(customers, changes).where("is_current").select("customer_id", "country")
    sums = enrichment.customer_sums(staging.dated_orders(orders).where(staging.is_valid_order()))
    valid = enrichment.with_countries(sums, countries).persist()
    return {
        "monthly_revenue": marts.monthly_revenue(valid),
        "rolling_revenue": marts.rolling_revenue(valid),
        "revenue_growth": marts.month_over_month(valid),
        "cohort_activity": marts.cohort_activity(valid),
        "staged": staging.stage_orders(orders),
        "quarantine": staging.orders_quarantine(orders),
    }


def _assert_equal(build, expected):
    for name, rows in expected.items():
        stored = getattr(build, name)() if hasattr(build, name) else build.mart(name)
        assert_same_rows(rows_of(stored.select(*rows.columns)), rows_of(rows))


def _tables(spark, folder):
    return tables.raw_orders(spark, folder), tables.raw_customers(spark, folder), tables.raw_customer_changes(spark, folder)


def test_any_split_equals_a_full_build(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGE_AFTER", 3)
    orders, customers, changes = _tables(spark, data_dir("odd"))
    build = RefreshedBuild(spark, scratch)
    # Loads in any order, so that old versions and changes arrive after newer ones.
    for run in range(4):
        taken = F.pmod(F.hash("loaded_at"), F.lit(4)) == run
        assert build.refresh(orders.where(taken), customers if run == 1 else customers.limit(0), changes.where(taken), str(run))
        if run == 1:
            seen = F.pmod(F.hash("loaded_at"), F.lit(4)) <= run
            _assert_equal(build, _full_build(orders.where(seen), customers, changes.where(seen)))
    expected = _full_build(orders, customers, changes)
    _assert_equal(build, expected)
    assert not build.refresh(orders, customers, changes, "2")
    _assert_equal(RefreshedBuild(spark, scratch), expected)


def test_unaffected_months_stay_and_crashes_lose_nothing(spark, scratch, monkeypatch):
    orders, customers, changes = _tables(spark, data_dir("sf0.001"))
    day = F.to_date("order_date", "yyyy-MM-dd")
    typed = orders.where("order_date like '2024-0_-__'")
    build = RefreshedBuild(spark, scratch)
    build.refresh(typed.where(F.month(day) < 3), customers, changes.limit(0), "early")
    pieces = {p.part: p.path for p in build.tables.pieces if p.table == "monthly_revenue"}
    before = rows_of(build.mart())

    march = typed.where(F.month(day) == 3).join(typed.where(F.month(day) < 3), "order_id", "left_anti").select(*orders.columns)
    monkeypatch.setattr(RefreshedBuild, "_check", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build.refresh(march, customers.limit(0), changes.limit(0), "march")
    monkeypatch.undo()
    for reader in (build, RefreshedBuild(spark, scratch)):
        assert_same_rows(rows_of(reader.mart()), before)

    again = RefreshedBuild(spark, scratch)
    assert again.refresh(march, customers.limit(0), changes.limit(0), "march")
    now = {p.part: p.path for p in again.tables.pieces if p.table == "monthly_revenue"}
    assert now.keys() == {"2024-01", "2024-02", "2024-03"}
    assert all(now[month] == path for month, path in pieces.items())
    _assert_equal(again, _full_build(march.unionByName(typed.where(F.month(day) < 3)), customers, changes.limit(0)))


def test_full_refresh_and_checks(spark, scratch):
    folder = data_dir("sf0.001")
    orders, customers, changes = _tables(spark, folder)
    stale = spark.createDataFrame(
        [("zz", "c", "2024-01-05", "completed", "9.00", "USD", "2024-01-05", "f", dt.datetime(2024, 1, 6))], schemas.RAW_ORDERS
    )
    RefreshedBuild(spark, scratch).refresh(stale, customers, changes, "stale")
    jobs.refresh_build_run(spark, folder, scratch, full=True)
    build = RefreshedBuild(spark, scratch)
    _assert_equal(build, _full_build(orders, customers, changes))
    report = {r.check_name: r.passed for r in build.check_report().collect()}
    assert report == {
        "mart_key_unique": True, "mart_key_not_null": True, "no_duplicate_orders": True,
        "orders_have_customer": False, "completed_amount_positive": False,
    }


def test_withdrawn_files_leave_what_a_build_without_them_holds(spark, scratch, monkeypatch):
    orders, customers, changes = _tables(spark, data_dir("odd"))
    build = RefreshedBuild(spark, scratch)
    build.refresh(orders, customers, changes, "all")
    faulty = F.pmod(F.hash("source_file"), F.lit(5)) == 0
    files = orders.where(faulty).select("source_file")
    before = rows_of(build.mart())
    monkeypatch.setattr(RefreshedBuild, "_check", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build.withdraw(files)
    monkeypatch.undo()
    assert_same_rows(rows_of(RefreshedBuild(spark, scratch).mart()), before)

    assert build.withdraw(files)
    _assert_equal(build, _full_build(orders.where(~F.coalesce(faulty, F.lit(False))), customers, changes))
    assert_same_rows(rows_of(build.tables.read("withdrawn")), rows_of(orders.where(faulty).select(*schemas.RAW_ORDER_COLUMNS)))
    pieces = list(build.tables.pieces)
    assert not build.withdraw(files)
    assert RefreshedBuild(spark, scratch).tables.pieces == pieces


def test_a_first_run_compares_only_orders_with_several_rows(spark, scratch):
    raw = fixtures.raw_orders(spark)
    ids = [r.order_id for r in raw.collect()]
    with Scratch(spark) as kept:
        new, several, touched = RefreshedBuild(spark, scratch)._compared_orders(kept, raw)
        assert sorted(r.order_id for r in new.collect()) == sorted(i for i in ids if ids.count(i) == 1)
        assert {r.order_id for r in several.collect()} == {i for i in ids if ids.count(i) > 1}
        assert touched.count() == len({i for i in ids if ids.count(i) > 1})
