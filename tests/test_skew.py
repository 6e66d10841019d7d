"""Skew-safe operators agree with brute-force versions on inputs with hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import parse_amount, parse_date
from tidemark.operators import profiles, staging, versions
from tidemark.operators.joins import hot_keys, lookup_join, with_likely_repeated

import fixtures
from helpers import assert_same_rows, rows_of


def test_repeat_rows_is_exact_for_small_and_large_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 2500), ("e", -1)], "k string, n long")
    out = versions.repeat_rows(df, "n", chunk=100)
    got = {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {"b": 1, "c": 3, "d": 2500}


def test_hot_keys_has_a_size_bound(spark):
    rows = [("hot", i) for i in range(600)] + [(f"k{i}", i) for i in range(400)] + [(f"r{i % 50}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v long")
    assert [r.key for r in hot_keys(df, "key", 4).collect()] == ["hot"]
    # Fewer than partitions, and keys seen once are never heavy.
    assert hot_keys(df, "key", 200).count() == 51
    assert hot_keys(df, "key", 100_000).count() == 51


def test_lookup_join_equals_plain_left_join(spark):
    facts = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [(f"k{i % 37}", i) for i in range(300)] + [(None, 1), ("missing", 2)],
        "key string, v long",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(37)], "key string, label string")
    got = lookup_join(facts, dim, "key")
    want = facts.join(dim, "key", "left")
    assert_same_rows(rows_of(got.select("key", "v", "label")), rows_of(want.select("key", "v", "label")))


def _window_quarantine(raw):
    """Brute force: rank every raw row with a window, as a single-machine engine would."""
    order = [F.col(c).desc_nulls_last() for c in ("u", "a", "loaded_at", "order_date", "status", "total_amount", "customer_id", "source_file")]
    ranked = raw.select(
        "*",
        parse_date("updated_at").alias("u"),
        parse_amount("total_amount").alias("a"),
    ).withColumn("rn", F.row_number().over(Window.partitionBy("order_id").orderBy(*order)))
    issue = staging.date_issue(parse_date("order_date"))
    reason = F.when(F.col("rn") > 1, F.lit("superseded")).otherwise(issue)
    return ranked.select(*schemas.RAW_ORDER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


@pytest.mark.parametrize("copies", [1, 3, 1500])
def test_quarantine_with_a_hot_order_and_hot_copies(spark, copies):
    base = fixtures.order_rows()
    hot = [r for r in base if r[0] == "o03"]
    # Many versions of one order, and many identical copies of its newest version.
    versions_of_hot = [
        ("o03", "c1", "2024-01-31", "completed", f"{i}.00", "USD", "2024-02-01", "f.csv", hot[0][-1]) for i in range(300)
    ]
    rows = base + versions_of_hot + [hot[1]] * copies + [base[0]] * copies
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    staged, quarantine = staging.stage_orders_with_quarantine(raw)
    assert_same_rows(rows_of(quarantine), rows_of(_window_quarantine(raw)))
    assert staged.count() + quarantine.count() == raw.count()
    newest = {r.order_id: r.total_amount for r in staged.collect()}
    assert float(newest["o03"]) == 299.0


def test_newest_version_ignores_arrival_order(spark):
    raw = fixtures.raw_orders(spark)
    shuffled = raw.repartition(7).sortWithinPartitions(F.rand(3))
    assert_same_rows(rows_of(versions.newest_versions(raw)), rows_of(versions.newest_versions(shuffled)))


def test_only_orders_with_several_rows_are_compared(spark):
    # Made-up orders: a thousand with one row each, and one with two versions.
    first = fixtures.order_rows()[0]
    rows = [(f"once{i}", *first[1:]) for i in range(1000)] + [("twice", *first[1:4], amount, *first[5:]) for amount in ("1.00", "2.00")]
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    marked = with_likely_repeated(raw, "order_id", "several")
    assert marked.where("several").select("order_id").distinct().count() < 10
    assert marked.where("several and order_id = 'twice'").count() == 2
    assert_same_rows(rows_of(versions.marked_versions(raw)), rows_of(versions.marked_repeats(raw)))


def _window_transitions(raw):
    """Brute force: pair consecutive distinct versions with a window over each whole order."""
    distinct = versions.distinct_rows(raw)
    ordered = Window.partitionBy(F.col("row.order_id")).orderBy(versions.rank_key(F.col("row")))
    pairs = distinct.select(F.lag(F.col("row.status")).over(ordered).alias("a"), F.col("row.status").alias("b"))
    return {
        (r.a, r.b): r.n
        for r in pairs.where("a is not null and a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).collect()
    }


def test_status_transitions_across_slices_of_a_hot_order(spark):
    from tidemark.operators import profiles

    # One order with many versions whose status alternates, cut into many slices.
    loaded = fixtures.BATCH_1_LOADED
    statuses = ["pending", "shipped", "refunded"]
    rows = [
        ("hot", "c1", "2024-01-05", statuses[(i // 7) % 3], f"{i}.00", "USD", "2024-01-06", "f.csv", loaded)
        for i in range(700)
    ] + fixtures.order_rows()
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    want = _window_transitions(raw)
    for slices in (1, 5, 16):
        got = {(r.from_status, r.to_status): r.transitions for r in profiles.status_transitions(raw, slices).collect()}
        assert got == want
    # The hot order alone changes status every 7 versions.
    assert sum(want.values()) == 99 + 1


def test_newest_rows_of_a_table_are_the_newest_versions(spark):
    raw = fixtures.raw_orders(spark)
    assert_same_rows(rows_of(versions.newest_of_table(raw)), rows_of(versions.newest_versions(raw)))


def test_transitions_look_only_at_orders_with_several_rows(spark, monkeypatch):
    raw = fixtures.raw_orders(spark)
    looked_at, store = set(), profiles.stored

    def noted(df, name):
        looked_at.update(r.order_id for r in df.collect())
        return store(df, name)

    monkeypatch.setattr(profiles, "stored", noted)
    profiles.status_transitions(raw).collect()
    ids = [r.order_id for r in raw.collect()]
    assert looked_at == {i for i in ids if ids.count(i) > 1}
