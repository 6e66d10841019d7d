"""Profiles of the raw data: versions, arrival, quarantine volume and catalogue health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import clean_text, parse_amount, parse_date, utc_day
from tidemark.operators import versions
from tidemark.operators.joins import with_likely_repeated
from tidemark.operators.staging import date_issue, in_range
from tidemark.sources.storage import stored
from tidemark.rules import DEFAULT_RULES, Rules


def order_version_history(raw: DataFrame) -> DataFrame:
    """How repeated orders changed between their oldest and newest versions.

    Built from aggregates only (counts, and min/max over the ranking struct), all
    combined map-side, so an order with very many versions is no hot task.
    """
    packed = raw.select(versions.row_struct().alias("row"))
    key = versions.rank_key(F.col("row"))
    agg = packed.groupBy(F.col("row.order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(parse_date(F.col("row.updated_at"))).alias("distinct_updates"),
        F.min(key)["row"].alias("oldest"),
        F.max(key)["row"].alias("newest"),
    )
    old_month = F.date_format(parse_date(F.col("oldest.order_date")), "yyyy-MM")
    new_month = F.date_format(parse_date(F.col("newest.order_date")), "yyyy-MM")
    return agg.where(F.col("row_count") > 1).select(
        "order_id",
        "row_count",
        "distinct_updates",
        F.col("oldest.status").alias("oldest_status"),
        F.col("newest.status").alias("newest_status"),
        (F.col("oldest.status") != F.col("newest.status")).alias("status_changed"),
        (old_month != new_month).alias("month_changed"),
        (parse_amount(F.col("newest.total_amount")) - parse_amount(F.col("oldest.total_amount")))
        .cast("decimal(18,2)")
        .alias("amount_change"),
    )


def status_transitions(raw: DataFrame, slices: int | None = None) -> DataFrame:
    """Number of status changes between consecutive versions, per (from, to) pair.

    An order with one row has no change, so only those that may have several are looked at.
    Identical copies are collapsed first (map-side). Dropping a copy identical to its
    predecessor only removes a pair with the same status on both sides, which is never
    counted. The distinct versions are then range-partitioned by (order_id, rank), so an
    order with very many versions is cut into slices held by different tasks: pairs
    inside a slice come from a window over (order, slice), and the pair across each
    slice boundary from the slices' first and last versions.
    """
    n = slices or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changed = with_likely_repeated(raw, "order_id", "several").where("several")
    distinct = versions.distinct_rows(changed).select(
        F.col("row.order_id").alias("order_id"),
        versions.rank_key(F.col("row")).alias("rank"),
        F.col("row.status").alias("status"),
    )
    sliced = distinct.repartitionByRange(n, "order_id", "rank").withColumn("slice", F.spark_partition_id())
    # Written, because both uses below need the same numbering even if a task runs again.
    sliced = stored(sliced, "version_slices")
    within = Window.partitionBy("order_id", "slice").orderBy("rank")
    inside = sliced.select(F.lag("status").over(within).alias("from_status"), F.col("status").alias("to_status"))
    ends = sliced.groupBy("order_id", "slice").agg(
        F.min(F.struct("rank", "status"))["status"].alias("first_status"),
        F.max(F.struct("rank", "status"))["status"].alias("last_status"),
    )
    across = ends.select(
        F.lag("last_status").over(Window.partitionBy("order_id").orderBy("slice")).alias("from_status"),
        F.col("first_status").alias("to_status"),
    )
    return (
        inside.unionByName(across)
        .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def lateness(raw: DataFrame) -> DataFrame:
    """Every raw row with a parsed updated_at and its lateness in whole days."""
    updated = parse_date("updated_at")
    return raw.where(updated.isNotNull()).select(
        "order_id",
        updated.alias("updated_at"),
        "loaded_at",
        "source_file",
        F.datediff(utc_day("loaded_at"), updated).alias("lateness_days"),
    )


def late_arrivals(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw rows that arrived more than lookback_days after their last update."""
    return lateness(raw).where(F.col("lateness_days") > rules.lookback_days)


def quarantine_summary(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantined raw rows per load day and reason, identical repeats counted each time.

    Every raw row is superseded but one per order, its newest version. So a day's superseded
    rows are its raw rows less its newest versions, and only the latter are looked for.
    """
    day = utc_day("loaded_at").alias("load_day")
    superseded = F.lit("superseded").alias("reason")
    issue = date_issue(parse_date("order_date"), rules).alias("reason")
    outcomes = F.array(F.struct(superseded, F.lit(-1).alias("n")), F.struct(issue, F.lit(1).alias("n")))
    newest = versions.newest_versions(raw, ("loaded_at", "order_date")).select(day, F.explode(outcomes).alias("o"))
    counted = raw.select(day, superseded, F.lit(1).alias("n")).unionByName(newest.select("load_day", "o.reason", "o.n"))
    return counted.where("reason is not null").groupBy("load_day", "reason").agg(F.sum("n").alias("rows")).where("rows > 0")


def reconcile_row_counts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw, staged and quarantined rows per load day; every day should balance.

    A staged order belongs to the load day of its kept newest row, a quarantined row to
    its own. What is superseded is counted as in quarantine_summary.
    """
    newest = versions.newest_versions(raw, ("loaded_at", "order_date"))
    staged = F.coalesce(in_range(parse_date("order_date"), rules), F.lit(False)).cast("long")
    day, none, one = utc_day("loaded_at").alias("load_day"), F.lit(0).cast("long"), F.lit(1).cast("long")
    # A newest version is staged or rejected for its date; every other raw row is superseded.
    kept = newest.select(day, none.alias("raw_rows"), staged.alias("staged_rows"), (-staged).alias("quarantined_rows"))
    rows = raw.select(day, one.alias("raw_rows"), none.alias("staged_rows"), one.alias("quarantined_rows"))
    counts = ("raw_rows", "staged_rows", "quarantined_rows")
    agg = rows.unionByName(kept).groupBy("load_day").agg(*(F.sum(c).alias(c) for c in counts))
    return agg.withColumn("balanced", F.col("raw_rows") == F.col("staged_rows") + F.col("quarantined_rows"))


def product_catalog_profile(raw_products: DataFrame, unknown: str = "UNKNOWN") -> DataFrame:
    """Per trimmed category: products, usable and unusable prices, and the price range."""
    price = parse_amount("unit_price")
    good = F.when(price > 0, price)
    return (
        raw_products.groupBy(F.coalesce(clean_text("category"), F.lit(unknown)).alias("category"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.count(good).alias("priced_count"),
            F.count(F.when(price.isNull() | (price <= 0), F.lit(1))).alias("bad_price_count"),
            F.min(good).cast("double").alias("min_price"),
            F.max(good).cast("double").alias("max_price"),
            F.try_divide(F.sum(good).cast("double"), F.count(good)).alias("avg_price"),
        )
    )


def customers_without_orders(staged: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw customers that no staged order names.

    Order customer ids are reduced to distinct values (map-side) before the anti join,
    so a bulk buyer adds one row, not all its orders.
    """
    buyers = staged.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return raw_customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "email", "country", parse_date("created_at").alias("created_at")
    )
