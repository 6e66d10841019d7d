"""Order lines: staged with their product's category, and compared with the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import clean_text, month_label, parse_amount, parse_date
from tidemark.operators import staging, versions
from tidemark.operators.joins import lookup_join, with_likely_repeated
from tidemark.rules import DEFAULT_RULES, Rules

QUANTITY_PATTERN = r"^[0-9]{1,9}\z"
LINE_AMOUNT = "decimal(28,2)"


def _with_reason(raw_lines: DataFrame) -> DataFrame:
    """Raw lines with their parsed values and `reason`, which is null if they are usable."""
    quantity = F.when(F.col("quantity").rlike(QUANTITY_PATTERN), F.col("quantity").cast("long"))
    typed = raw_lines.withColumn("units", quantity).withColumn("price", parse_amount("unit_price"))
    reason = F.when(F.coalesce("units", F.lit(0)) == 0, "bad_quantity").when(F.coalesce("price", F.lit(0)) <= 0, "bad_price")
    return typed.withColumn("reason", reason)


def _judged(raw_lines: DataFrame) -> DataFrame:
    """The same for distinct raw lines, with their copies. Only lines that may be repeated are compared."""
    marked = with_likely_repeated(raw_lines, F.struct(*raw_lines.columns), "several")
    once = marked.where("not several").select(*raw_lines.columns, F.lit(1).cast("long").alias("copies"))
    counted = marked.where("several").groupBy(*raw_lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    return _with_reason(once.unionByName(counted))


def usable_products(raw_lines: DataFrame) -> DataFrame:
    """order_id and product_id of every usable raw line, repeats included."""
    return _with_reason(raw_lines).where("reason is null").select("order_id", "product_id")


def stage_order_lines(raw_lines: DataFrame, raw_products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Usable order lines, typed and without repeats, with the category of their product.

    Lines of unknown products, and products without a category, get the unknown label. The
    lookup is skew-safe: a best-seller may be on a large share of all lines.
    """
    categories = raw_products.select("product_id", clean_text("category").alias("known"))
    lines = _judged(raw_lines).where("reason is null").select("order_id", "line_number", "product_id", "units", "price")
    return lookup_join(lines, categories, "product_id", hot_source=raw_lines.select("product_id")).select(
        "order_id", "line_number", "product_id",
        F.coalesce("known", F.lit(rules.unknown_category)).alias("category"),
        F.col("units").alias("quantity"),
        F.col("price").alias("unit_price"),
        (F.col("units") * F.col("price")).cast(LINE_AMOUNT).alias("line_amount"),
    )


def quarantined_lines(raw_lines: DataFrame) -> DataFrame:
    """Every other raw line with its reason: repeated, bad_quantity or bad_price."""
    judged = _judged(raw_lines)
    repeats = judged.select(*raw_lines.columns, F.lit("repeated").alias("reason"), (F.col("copies") - 1).alias("n"))
    unusable = judged.where("reason is not null").select(*raw_lines.columns, "reason", F.lit(1).cast("long").alias("n"))
    return versions.repeat_rows(repeats.unionByName(unusable), "n")


def valid_order_amounts(raw_orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """order_id, order_date and total_amount of every valid order."""
    newest = versions.newest_of_table(raw_orders, ("order_id", "order_date", "status", "total_amount"))
    typed = newest.withColumn("order_date", parse_date("order_date")).withColumn("total_amount", parse_amount("total_amount"))
    valid = typed.where(staging.in_range(F.col("order_date"), rules) & staging.is_valid_order(rules))
    return valid.select("order_id", "order_date", "total_amount")


def revenue_by_category(lines: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per product category and month, from the lines of
    valid orders. Lines are summed per order first, so no task holds a set of order ids."""
    months = valid_orders.select("order_id", month_label("order_date").alias("year_month"))
    per_order = lines.groupBy("order_id", "category").agg(F.sum("line_amount").alias("amount"), F.sum("quantity").alias("units"))
    return per_order.join(months, "order_id").groupBy("category", "year_month").agg(
        F.sum("amount").cast("double").alias("total_revenue"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("order_count"),
    )


def order_total_reconciliation(lines: DataFrame, valid_orders: DataFrame) -> DataFrame:
    """Valid orders without lines, or whose lines don't add up to the order's amount."""
    sums = lines.groupBy("order_id").agg(F.sum("line_amount").cast(LINE_AMOUNT).alias("lines_amount"))
    difference = (F.col("total_amount") - F.col("lines_amount")).cast(LINE_AMOUNT)
    compared = valid_orders.join(sums, "order_id", "left").withColumn("difference", difference)
    issue = F.when(F.col("lines_amount").isNull(), "no_lines").when(F.col("difference") != 0, "amount_differs")
    return compared.withColumn("issue", issue).where("issue is not null").select(
        "order_id", "order_date", "total_amount", "lines_amount", "difference", "issue"
    )
