"""How reported revenue changed from one month-end close to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import month_label, parse_amount, utc_day
from tidemark.operators import staging, versions
from tidemark.rules import DEFAULT_RULES, Rules

REVENUE = "decimal(28,2)"


def _contribution(row: Column, sign: int, rules: Rules) -> Column:
    """What a version adds to its month at a close; the month is null if it counts nowhere."""
    month, amount = month_label(staging.revenue_day(row, rules)), parse_amount(row["total_amount"])
    return F.struct(month.alias("year_month"), (amount * sign).alias("revenue"), F.lit(sign).alias("orders"))


def revenue_restatement(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue and orders of every month of the valid range, as known at each month's end.

    Each order is reduced to its newest version per month of loading. Where a later month
    brings a newer one, the older is taken back at that month's close and the newer added, so
    all closes come out of a single pass: a close is the sum of what changed up to it. Rows
    without a load time count as known at the first close.
    """
    bounds = raw.agg(F.min(utc_day("loaded_at")).alias("first"), F.max(utc_day("loaded_at")).alias("last"))
    loaded = raw.select(F.last_day(utc_day("loaded_at")).alias("close_date"), versions.row_struct().alias("row"))
    newest = loaded.groupBy(F.col("row.order_id").alias("order_id"), "close_date").agg(F.max(versions.rank_key(F.col("row"))).alias("rank"))
    closes = Window.partitionBy("order_id").orderBy("close_date")
    known = newest.select("order_id", "close_date", F.max("rank").over(closes).alias("now"))
    known = known.withColumn("before", F.lag("now").over(closes)).where("before is null or before <> now")
    changes = F.array(_contribution(F.col("before.row"), -1, rules), _contribution(F.col("now.row"), 1, rules))
    changes = known.select("close_date", F.explode(changes).alias("c")).where("c.year_month is not null")
    first = F.last_day(bounds.select("first").scalar())
    changes = changes.groupBy(F.coalesce("close_date", first).alias("close_date"), "c.year_month").agg(
        F.sum("c.revenue").alias("revenue"), F.sum("c.orders").alias("orders")
    )

    months = F.sequence(F.lit(rules.valid_from.replace(day=1)), F.lit(rules.valid_to.replace(day=1)), F.expr("interval 1 month"))
    starts = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    grid = bounds.where("first is not null").select(F.explode(starts).alias("start"))
    grid = grid.select(F.last_day("start").alias("close_date"), F.explode(F.transform(months, month_label)).alias("year_month"))
    # From here on there is one row per close and month, however many orders there are.
    so_far = Window.partitionBy("year_month").orderBy("close_date")
    full = grid.join(changes, ["close_date", "year_month"], "left").na.fill(0, ["orders"])
    revenue = F.coalesce("revenue", F.lit(0).cast(REVENUE))
    return full.select(
        "close_date", "year_month", F.sum(revenue).over(so_far).cast(REVENUE).alias("total_revenue"),
        F.sum("orders").over(so_far).alias("order_count"), revenue.cast(REVENUE).alias("revenue_change"),
    )
