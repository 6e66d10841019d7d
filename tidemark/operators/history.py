"""Dated versions of a customer's country, from the customer file and later changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_date
from tidemark.operators.enrichment import country_or_unknown
from tidemark.rules import DEFAULT_RULES, Rules


def dated_countries(raw_customers: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """customer_id, day and `change` (loaded_at, country): one row per customer and day.

    The customer file has the null day, before all others. Of several changes on a day the
    one loaded last counts, then the greatest country, null last. Changes without a valid
    day are ignored. Combined before the shuffle, so repeated rows cost little.
    """
    given = raw_customers.select("customer_id", F.lit(None).cast("date").alias("day"), F.lit(None).cast("timestamp").alias("loaded_at"), "country")
    changed = raw_changes.select("customer_id", parse_date("updated_at").alias("day"), "loaded_at", "country").where("day is not null")
    rows = given.unionByName(changed)
    return rows.groupBy("customer_id", "day").agg(F.max(F.struct("loaded_at", "country")).alias("change"))


def customer_history(raw_customers: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """One row per customer and period with the same country, numbered from 1.

    valid_from is null for what the customer file says; valid_to is the day of the next
    version, which it no longer covers, and null for the current one. A change to the
    country that the customer already has starts no version.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = dated_countries(raw_customers, raw_changes).select("customer_id", "day", F.col("change.country").alias("country"))
    same = F.lag("country").over(by_day).eqNullSafe(F.col("country")) & (F.row_number().over(by_day) > 1)
    versions = days.withColumn("same", same).where("not same")
    following = F.lead("day").over(by_day)
    return versions.select(
        "customer_id",
        F.row_number().over(by_day).alias("version"),
        "country",
        F.col("day").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def with_countries_then(sums: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """enrichment.customer_sums with the country each customer had on the order day.

    Periods of a customer don't overlap, so every row finds at most one. The rows are sums per
    customer and day; even a bulk buyer has only as many as there are days.
    """
    versions = history.select(
        F.col("customer_id").alias("owner"), country_or_unknown(F.col("country"), rules).alias("then"), "valid_from", "valid_to"
    )
    covers = "customer_id = owner and (valid_from is null or valid_from <= order_date) and (valid_to is null or valid_to > order_date)"
    joined = sums.join(versions, F.expr(covers), "left")
    return joined.select(*sums.columns, F.coalesce("then", F.lit(rules.unknown_country)).alias("country"))
