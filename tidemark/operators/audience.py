"""Distinct customers of any period, from stored sketches instead of the orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches keep up to 2^14 customers exactly; beyond that their standard error is below 1%.
SKETCH_SIZE = 14


def audience_days(valid: DataFrame) -> DataFrame:
    """Per country and day the number of orders and a sketch of the customers who ordered.

    Sketches of different days can be united and intersected, so the size of this table
    depends on the calendar, not on how many customers or orders there are.
    """
    return valid.groupBy("country", "order_date").agg(
        F.sum("orders").alias("orders"), F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")
    )


def active_customers(days: DataFrame, first: dt.date, last: dt.date, length: int = 30) -> DataFrame:
    """Customers in the `length` days that end on each day from first to last, in the `length`
    days before those, and in both; with the orders of the first period."""
    ends = F.sequence(F.greatest("order_date", F.lit(first)), F.least(F.date_add("order_date", 2 * length - 1), F.lit(last)))
    within = days.where(F.col("order_date").between(F.lit(first - dt.timedelta(2 * length - 1)), F.lit(last)))
    rows = within.withColumn("last_day", F.explode(ends))
    current = F.date_diff("last_day", "order_date") < length
    periods = rows.groupBy("country", "last_day").agg(
        F.coalesce(F.sum(F.when(current, F.col("orders"))), F.lit(0)).alias("order_count"),
        F.theta_union_agg(F.when(current, F.col("customers")), SKETCH_SIZE).alias("now"),
        F.theta_union_agg(F.when(~current, F.col("customers")), SKETCH_SIZE).alias("before"),
    )
    return periods.select(
        "country", "last_day", "order_count",
        F.theta_sketch_estimate("now").alias("active_customers"),
        F.theta_sketch_estimate("before").alias("previous_customers"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("returning_customers"),
    )
