"""Enriched orders: staged orders with their customer's country, month and validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import clean_text, month_label
from tidemark.operators.joins import lookup_join
from tidemark.operators.staging import is_valid_order
from tidemark.rules import DEFAULT_RULES, Rules

ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "year_month",
    "country",
    "is_valid",
)


def country_or_unknown(country: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The raw country text, or the unknown-country label when null or blank."""
    return F.when(clean_text(country).isNotNull(), country).otherwise(F.lit(rules.unknown_country))


def customer_countries(raw_customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """customer_id -> country lookup, one row per customer, with a match marker."""
    return raw_customers.select(
        "customer_id",
        country_or_unknown(F.col("country"), rules).alias("customer_country"),
        F.lit(True).alias("customer_found"),
    )


def enrich_orders(
    staged: DataFrame,
    raw_customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """One row per staged order with year_month, country and is_valid.

    The country comes from the customer with exactly this customer_id; customers
    sharing an email keep their own country. An order with no known customer keeps
    its revenue under the unknown-country label. has_customer tells the two apart.
    The join is skew-safe (see lookup_join); heavy buyers are counted on hot_source,
    by default the staged orders.
    """
    joined = lookup_join(staged, customer_countries(raw_customers, rules), "customer_id", hot_source=hot_source)
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        month_label("order_date").alias("year_month"),
        F.coalesce("customer_country", F.lit(rules.unknown_country)).alias("country"),
        is_valid_order(rules).alias("is_valid"),
        F.coalesce("customer_found", F.lit(False)).alias("has_customer"),
    )


def valid_orders(enriched: DataFrame) -> DataFrame:
    """Orders that count as earned revenue, each with its revenue and as one order."""
    valid = enriched.where("is_valid")
    return valid.withColumn("revenue", F.col("total_amount")).withColumn("orders", F.lit(1).cast("long"))


def customer_sums(orders: DataFrame) -> DataFrame:
    """Orders summed per customer, day and status: orders, revenue, missing_amounts.

    Even a customer with a third of all orders has only as many rows as there are days and
    statuses afterwards, so what follows needs no care for heavy keys.
    """
    sums = orders.groupBy("customer_id", "order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.count(F.when(F.col("total_amount").isNull(), F.lit(1))).alias("missing_amounts"),
    )
    return sums.withColumn("year_month", month_label("order_date"))


def with_countries(sums: DataFrame, raw_customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """customer_sums with country and has_customer, under the same rules as enrich_orders."""
    joined = sums.join(customer_countries(raw_customers, rules), "customer_id", "left")
    return joined.select(
        *sums.columns,
        F.coalesce("customer_country", F.lit(rules.unknown_country)).alias("country"),
        F.coalesce("customer_found", F.lit(False)).alias("has_customer"),
    )
