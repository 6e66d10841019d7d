"""How customers compare with all others: by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.rules import DEFAULT_RULES, Rules
from tidemark.sources.storage import Scratch

SCORES = 5


def customer_values(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """recency_days, order_count and total_revenue of each customer, from sums per customer and day."""
    return sums.groupBy("customer_id").agg(
        F.date_diff(F.lit(rules.valid_to), F.max("order_date")).alias("recency_days"),
        F.sum("orders").alias("order_count"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
    )


def score_steps(rows: DataFrame, measures: dict[str, Column], scores: int = SCORES) -> dict[str, list]:
    """For each measure, the values from which on a row has a score above 1, in order.

    A row's score is 1 + the whole part of scores * (rows with a smaller value) / (all rows).
    Equal values are counted before they are sorted, so a value that most rows share is one
    row. The sort is spread over tasks by ranges of values; each range learns how many rows lie
    below it from the totals of the others. No more than `scores` values a measure are collected.
    """
    with Scratch(rows.sparkSession) as scratch:
        stacked = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), v.cast("decimal(38,2)").alias("value")) for name, v in measures.items())))
        counted = rows.select(stacked.alias("m")).groupBy("m.measure", "m.value").count()
        ranges = counted.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id())
        ranges = scratch.keep(ranges, "value-ranges")
        totals = ranges.groupBy("measure", "range").agg(F.sum("count").alias("in_range"))
        measure = Window.partitionBy("measure")
        totals = totals.select(
            "measure", "range", F.sum("in_range").over(measure).alias("n"),
            (F.sum("in_range").over(measure.orderBy("range")) - F.col("in_range")).alias("in_lower_ranges"),
        )
        inside = F.sum("count").over(Window.partitionBy("measure", "range").orderBy("value")) - F.col("count")
        below = ranges.withColumn("inside", inside).join(F.broadcast(totals), ["measure", "range"])
        score = F.expr(f"{scores} * (in_lower_ranges + inside) div n")
        steps = below.groupBy("measure", score.alias("score")).agg(F.min("value").alias("value")).where("score > 0").collect()
    # A value that many rows share can lift the next one by several scores at once.
    reached = {name: [[r.value for r in steps if r.measure == name and r.score >= s] for s in range(1, scores)] for name in measures}
    return {name: [min(values) for values in lists if values] for name, lists in reached.items()}


def value_scores(customers: DataFrame) -> DataFrame:
    """customer_values with recency_score, frequency_score and revenue_score from 1 to 5, 5 the best."""
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("order_count"), "revenue_score": F.col("total_revenue")}
    steps = score_steps(customers, measures)

    def score(name: str) -> Column:
        return sum(((measures[name] >= F.lit(step)).cast("int") for step in steps[name]), F.lit(1))

    return customers.select("*", *(score(name).alias(name) for name in measures))
