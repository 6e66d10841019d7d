"""The layers of a build under names that SQL can query, with a profile of what they hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import enrichment, staging
from tidemark.rules import DEFAULT_RULES, Rules
from tidemark.sources.storage import empty_relation, publish_view

# (layer, relation, kind, description)
RELATIONS = (
    ("raw", "orders", "table", "Every delivered version of an order, as text, exactly as it landed"),
    ("raw", "customers", "table", "The customer file, as text, exactly as it landed"),
    ("raw", "products", "table", "The product catalogue, as text, exactly as it landed"),
    ("staging", "stg_orders", "view", "The newest version of every order with a valid day, typed, with flags for its amount"),
    ("staging", "stg_customers", "view", "Customers with typed sign-up days; those who share an email address are flagged"),
    ("staging", "stg_products", "view", "Products with trimmed names and typed prices"),
    ("intermediate", "int_orders_enriched", "view", "Staged orders with their month, their customer's country and whether they count as revenue"),
    ("marts", "fct_monthly_revenue", "table", "Revenue, orders and average order value per country and month"),
)
RAW_SCHEMAS = {"orders": schemas.RAW_ORDERS, "customers": schemas.RAW_CUSTOMERS, "products": schemas.RAW_PRODUCTS}


def publish_build(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES) -> None:
    """Make every relation queryable as <layer>_<relation>.

    `tables` holds the stored ones: orders, customers, products and fct_monthly_revenue. Those
    that don't exist yet are published empty, with their final columns and types, so queries
    written against a build work before its first load. Staging and intermediate relations are
    views: they store nothing and always follow the raw tables.
    """
    raw = {name: tables.get(name, empty_relation(spark, schema)) for name, schema in RAW_SCHEMAS.items()}
    staged = staging.stage_orders(raw["orders"], rules)
    relations = raw | {
        "stg_orders": staged,
        "stg_customers": staging.stage_customers(raw["customers"]),
        "stg_products": staging.stage_products(raw["products"]),
        "int_orders_enriched": enrichment.enrich_orders(staged, raw["customers"], rules).select(*enrichment.ENRICHED_COLUMNS),
        "fct_monthly_revenue": tables.get("fct_monthly_revenue", empty_relation(spark, schemas.MONTHLY_REVENUE)),
    }
    for layer, relation, _, _ in RELATIONS:
        publish_view(relations[relation], layer, relation)


def _column_counts(df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values of every column by its position.

    All columns are counted in one pass: equal values meet as (position, text) and are summed
    before the shuffle, so a value that fills a column is one row per task.
    """
    values = [F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns, 1)]
    counts = df.select(F.explode(F.array(*values)).alias("v")).groupBy("v.position", "v.value").agg(F.count(F.lit(1)).alias("n"))
    nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    return counts.groupBy("position").agg(F.sum("n").alias("row_count"), nulls.alias("null_count"), F.count("value").alias("distinct_count"))


def describe_build(spark: SparkSession) -> DataFrame:
    """One row per published relation and column: what it is and what it holds."""
    about, counts = [], []
    for layer, relation, kind, description in RELATIONS:
        df = spark.table(f"{layer}_{relation}")
        about += [(layer, relation, kind, description, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema, 1)]
        counts.append(_column_counts(df).withColumn("relation", F.lit(relation)))
    found = counts[0]
    for other in counts[1:]:
        found = found.unionByName(other)
    columns = spark.createDataFrame(
        about, "layer string, relation string, kind string, description string, position int, column_name string, data_type string"
    )
    totals = ("row_count", "null_count", "distinct_count")
    joined = columns.join(found, ["relation", "position"], "left")
    return joined.select(*columns.columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals))
