"""Defects among arriving order rows per day, and days on which deliveries were unusual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_amount, parse_date, utc_day
from tidemark.operators.staging import in_range
from tidemark.rules import DEFAULT_RULES, Rules

DAYS_BEFORE = 28
DAYS_NEEDED = 14
TIMES_SPREAD = 5
LEAST_SPREAD = {"rows_loaded": 1.0}  # what a smaller spread counts as; 0.01 for shares


def defect_counts(raw: DataFrame, raw_customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw order rows per load day, and how many have a bad date, no amount or no customer.

    Rows are counted per customer and day before customers are looked up, so even a bulk buyer
    has only as many rows in the join as there are days.
    """
    known = raw_customers.select("customer_id", F.lit(True).alias("known")).distinct()
    day = parse_date("order_date")
    counts = raw.groupBy("customer_id", utc_day("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count(F.when(~F.coalesce(in_range(day, rules), F.lit(False)), F.lit(1))).alias("bad_date_rows"),
        F.count(F.when(parse_amount("total_amount").isNull(), F.lit(1))).alias("missing_amount_rows"),
    )
    orphans = F.when(F.col("known").isNull(), F.col("rows_loaded")).otherwise(0)
    return counts.join(known, "customer_id", "left").groupBy("load_day").agg(
        *(F.sum(c).alias(c) for c in ("rows_loaded", "bad_date_rows", "missing_amount_rows")), F.sum(orphans).alias("orphan_rows")
    )


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(counts: DataFrame) -> DataFrame:
    """Every day's volume and defect shares beside what was usual in the four weeks before.

    `counts` is defect_counts. The usual value is the median of the days before and the spread
    their median distance from it, so single bad days don't hide later ones. The rows are
    calendar days; the windows over them stay small whatever the number of orders.
    """
    bounds = counts.agg(F.min("load_day").alias("first"), F.max("load_day").alias("last")).where("first is not null")
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("load_day")).join(counts, "load_day", "left")
    loaded = F.coalesce("rows_loaded", F.lit(0)).cast("double")
    shares = {"bad_date": "bad_date_rows", "missing_amount": "missing_amount_rows", "orphan": "orphan_rows"}
    measures = [F.struct(F.lit("rows_loaded").alias("measure"), loaded.alias("value"))]
    measures += [F.struct(F.lit(m).alias("measure"), (F.col(c) / F.col("rows_loaded")).alias("value")) for m, c in shares.items()]
    rows = days.select("load_day", F.explode(F.array(*measures)).alias("m")).select("load_day", "m.*")

    before = Window.partitionBy("measure").orderBy("load_day").rowsBetween(-DAYS_BEFORE, -1)
    rows = rows.withColumn("past", F.collect_list("value").over(before))
    rows = rows.withColumn("usual", F.when(F.size("past") >= DAYS_NEEDED, _median(F.col("past"))))
    rows = rows.withColumn("spread", _median(F.transform("past", lambda x: F.abs(x - F.col("usual")))))
    least = F.coalesce(*(F.when(F.col("measure") == m, F.lit(s)) for m, s in LEAST_SPREAD.items()), F.lit(0.01))
    far = F.abs(F.col("value") - F.col("usual")) > TIMES_SPREAD * F.greatest("spread", least)
    return rows.select("load_day", "measure", "value", "usual", "spread", F.coalesce(far, F.lit(False)).alias("is_unusual"))
