"""Incremental refresh: any split into batches, replays and interrupted refreshes end
where a full rebuild does."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import enrichment, marts, staging, versions
from tidemark.plans import incremental

import fixtures
from helpers import assert_same_rows, rows_of


def _rebuild(spark, raw):
    staged = staging.stage_orders(raw)
    return marts.monthly_revenue(enrichment.valid_orders(enrichment.enrich_orders(staged, fixtures.raw_customers(spark))))


def test_changed_rows_uses_the_mark_of_in_range_orders(spark):
    first, second = fixtures.raw_orders(spark, (1,)), fixtures.raw_orders(spark, (2,))
    target = staging.stage_orders(first)
    assert target.agg(F.max("updated_at")).first()[0] == dt.date(2024, 3, 31)
    changed = incremental.changed_rows(second, target, 30)
    assert sorted(r.order_id for r in changed.collect()) == ["o04", "o13", "o14"]
    empty_target = target.where(F.lit(False))
    assert incremental.changed_rows(second, empty_target, 30).count() == 3


def test_append_adds_each_distinct_row_once(spark, scratch):
    log = scratch + "/log"
    raw = fixtures.raw_orders(spark)
    doubled = raw.unionByName(raw)
    incremental.append_new(spark, fixtures.raw_orders(spark, (1,)), log)
    incremental.append_new(spark, doubled, log)
    after = incremental.append_new(spark, doubled, log)
    assert_same_rows(rows_of(after), rows_of(raw.distinct()))


def test_merge_equals_dedup_over_all_rows(spark):
    target = versions.newest_versions(fixtures.raw_orders(spark, (1,)))
    merged = incremental.merge_latest(target, fixtures.raw_orders(spark, (2,)))
    assert_same_rows(rows_of(merged), rows_of(versions.newest_versions(fixtures.raw_orders(spark))))


def test_backfill_replaces_only_chosen_months(spark, scratch):
    path = scratch + "/mart"
    valid = enrichment.valid_orders(enrichment.enrich_orders(staging.stage_orders(fixtures.raw_orders(spark)), fixtures.raw_customers(spark)))
    stale = marts.monthly_revenue(enrichment.valid_orders(enrichment.enrich_orders(
        staging.stage_orders(fixtures.raw_orders(spark, (1,))), fixtures.raw_customers(spark))))
    stale.write.partitionBy("year_month").parquet(path)
    incremental.backfill_months(spark, path, valid, ["2024-02", "2024-03"])
    got = {(r.country, r.year_month): r.order_count for r in incremental.read_mart(spark, path).collect()}
    # January was not chosen and keeps its old rows (JP 2024-01 is stale on purpose).
    assert got == {
        ("JP", "2024-01"): 1,
        ("US", "2024-01"): 3,
        ("JP", "2024-03"): 2,
        ("UNKNOWN", "2024-03"): 1,
        ("US", "2024-03"): 1,
    }


def test_next_run_takes_in_late_rows_and_customers(spark, scratch):
    raw, customers = fixtures.raw_orders(spark), fixtures.raw_customers(spark)
    last = raw.agg(F.max(F.to_date("loaded_at"))).first()[0]
    kept = (F.to_date("loaded_at") < F.lit(last)) | (F.crc32("order_id") % 2 == 0)
    for name, orders, known in (("early", raw.where(kept), customers.where(F.lit(False))), ("late", raw, customers)):
        orders.write.parquet(f"{scratch}/{name}/raw_orders.parquet")
        known.write.parquet(f"{scratch}/{name}/raw_customers.parquet")
    expected = rows_of(_rebuild(spark, raw))
    jobs.monthly_revenue_incremental(spark, f"{scratch}/early", f"{scratch}/mart")
    for _ in range(2):
        assert_same_rows(rows_of(jobs.monthly_revenue_incremental(spark, f"{scratch}/late", f"{scratch}/mart")), expected)
