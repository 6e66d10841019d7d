"""Selecting, logging and merging arriving order rows, and recomputing chosen months.

The incrementally kept mart itself is in revenue_store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.parsing import parse_date, utc_day
from tidemark.operators import marts, versions
from tidemark.sources.storage import balanced, exists, replace_partitions


def changed_rows(source: DataFrame, target_staged: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Rows of source new or changed since the target's high-water mark, with a lookback.

    The mark is the latest updated_at of the staged target (only in-range orders are
    staged, so a future-dated order cannot push it ahead). Selected are rows whose
    parsed updated_at is on or after mark - lookback_days, rows whose updated_at does
    not parse, and, when the target is empty, all rows. The mark is one scalar
    computed inside the query, never collected.
    """
    mark = target_staged.select(F.max("updated_at")).scalar()
    updated = parse_date("updated_at")
    keep = mark.isNull() | updated.isNull() | (updated >= F.date_sub(mark, lookback_days))
    return source.where(keep)


def append_new(spark: SparkSession, changes: DataFrame, log_path: str) -> DataFrame:
    """Append to the log at log_path the rows of changes not already in it.

    Rows compare on all columns, nulls equal. The comparison key is the whole row, which
    is distinct on both sides, so the anti join has no hot key. The log is partitioned by
    load day, which identical rows share, so only the days of the batch are read again. A
    replayed batch adds nothing. Returns the log afterwards.
    """
    columns = changes.columns
    stored = T.StructType([*changes.schema.fields, T.StructField("load_day", T.DateType())])
    day = utc_day("loaded_at").alias("load_day")
    fresh = changes.select(day, F.struct(*columns).alias("_row")).distinct()
    if exists(spark, log_path):
        days = [r[0] for r in changes.select(day).distinct().collect()]
        known = F.col("load_day").isin([d for d in days if d]) | F.col("load_day").isNull()
        log = spark.read.schema(stored).parquet(log_path).where(known)
        fresh = fresh.join(log.select(F.struct(*columns).alias("_row")), "_row", "left_anti")
    balanced(fresh.select("_row.*", "load_day"), ("load_day",)).write.mode("append").partitionBy("load_day").parquet(log_path)
    return spark.read.schema(stored).parquet(log_path).select(*columns)


def merge_latest(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert raw order versions into a keyed state of newest raw versions.

    New order_ids are inserted; for a known order_id the newer of the stored and the
    arriving versions wins. Orders not touched by changes pass through unchanged.
    """
    packed_changes = changes.select(versions.row_struct().alias("row"))
    touched_keys = packed_changes.select(F.col("row.order_id").alias("order_id")).distinct()
    untouched = target.join(touched_keys, "order_id", "left_anti")
    touched = target.join(touched_keys, "order_id", "left_semi").select(versions.row_struct().alias("row"))
    winners = versions.newest_rows(touched.unionByName(packed_changes)).select(*versions.unpack())
    return untouched.select(*schemas.RAW_ORDER_COLUMNS).unionByName(winners)


def _mart_markers(spark: SparkSession, months: list[str]) -> DataFrame:
    """One empty row per month, so a month partition is replaced even when it has no rows."""
    return spark.createDataFrame([(m,) for m in months], "year_month string").select(
        F.lit(None).cast("string").alias("country"),
        "year_month",
        F.lit(None).cast("double").alias("total_revenue"),
        F.lit(None).cast("long").alias("order_count"),
        F.lit(None).cast("double").alias("avg_order_value"),
    )


def backfill_months(
    spark: SparkSession, mart_path: str, valid: DataFrame, months: list[str]
) -> None:
    """Recompute the chosen months of a month-partitioned mart from all valid orders.

    Only the chosen month partitions are overwritten; a chosen month without valid
    orders keeps only an empty marker row, which readers skip.
    """
    fresh = marts.monthly_revenue(valid.where(F.col("year_month").isin(months))).select(
        *schemas.MONTHLY_REVENUE_COLUMNS
    )
    replace_partitions(fresh.unionByName(_mart_markers(spark, months)), mart_path, ("year_month",))


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """A month-partitioned mart without its empty marker rows."""
    return (
        spark.read.schema(schemas.MONTHLY_REVENUE)
        .parquet(mart_path)
        .where(F.col("country").isNotNull())
        .select(*schemas.MONTHLY_REVENUE_COLUMNS)
    )
