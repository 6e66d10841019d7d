"""Revenue marts and business metrics over valid orders.

Every metric aggregates before it windows or joins: per-customer metrics first
collapse orders to one row per customer and month (map-side combined, so a bulk
buyer is one row per task), and per-country windows run over days or months, whose
number is bounded by the calendar rather than by the data.

Every row of the input stands for `orders` orders with `revenue` in total: a single order
(enrichment.valid_orders) or a customer's orders of a day (enrichment.customer_sums).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import month_index
from tidemark.operators.enrichment import country_or_unknown
from tidemark.rules import DEFAULT_RULES, Rules


def _revenue(c: str = "revenue") -> Column:
    """Exact decimal sum; converted to double only when reported."""
    return F.sum(c)


def _with_average(df: DataFrame) -> DataFrame:
    return df.select(
        "country",
        "year_month",
        F.col("revenue").cast("double").alias("total_revenue"),
        "order_count",
        (F.col("revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
    )


def monthly_revenue(valid: DataFrame) -> DataFrame:
    """Monthly revenue mart: one row per country and month with valid orders."""
    agg = valid.groupBy("country", "year_month").agg(
        _revenue().alias("revenue"), F.sum("orders").alias("order_count")
    )
    return _with_average(agg)


def monthly_revenue_rollup(valid: DataFrame, all_label: str = "ALL") -> DataFrame:
    """Monthly revenue with subtotals per country, per month and overall ('ALL').

    Orders are summed to country and month first; the cube then works on that small table.
    grouping() tells a subtotal from a real value.
    """
    monthly = valid.groupBy("country", "year_month").agg(_revenue().alias("revenue"), F.sum("orders").alias("orders"))
    agg = monthly.cube("country", "year_month").agg(
        _revenue().alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.grouping("country").alias("g_country"),
        F.grouping("year_month").alias("g_month"),
    )
    labelled = agg.where("order_count is not null").select(
        F.when(F.col("g_country") == 1, F.lit(all_label)).otherwise(F.col("country")).alias("country"),
        F.when(F.col("g_month") == 1, F.lit(all_label)).otherwise(F.col("year_month")).alias("year_month"),
        "revenue",
        "order_count",
    )
    return _with_average(labelled)


def daily_revenue(valid: DataFrame) -> DataFrame:
    """Valid revenue and order count per country and order day."""
    return valid.groupBy("country", "order_date").agg(
        _revenue().cast("double").alias("revenue"), F.sum("orders").alias("order_count")
    )


def rolling_revenue(valid: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per country and day, and over that day and the days-1 calendar days before.

    Days are aggregated first, so the window sorts at most one row per country and
    calendar day; the frame is a range of day numbers, so missing days count as zero.
    """
    daily = valid.groupBy("country", "order_date").agg(_revenue().alias("daily"))
    frame = Window.partitionBy("country").orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "country",
        "order_date",
        F.col("daily").cast("double").alias("daily_revenue"),
        F.sum("daily").over(frame).cast("double").alias("rolling_revenue"),
    )


def month_over_month(valid: DataFrame) -> DataFrame:
    """Monthly revenue per country with the previous calendar month's and growth in percent.

    The previous month must be the immediately preceding calendar month: a gap is not
    bridged. Growth is null when there is no previous revenue or it is zero.
    """
    monthly = valid.groupBy("country", "year_month").agg(
        _revenue().alias("revenue"), F.min(month_index("order_date")).alias("m")
    )
    w = Window.partitionBy("country").orderBy("m")
    prev = F.when(F.lag("m").over(w) == F.col("m") - 1, F.lag("revenue").over(w))
    with_prev = monthly.select("country", "year_month", "revenue", prev.alias("prev"))
    total, previous = F.col("revenue").cast("double"), F.col("prev").cast("double")
    return with_prev.select(
        "country",
        "year_month",
        total.alias("total_revenue"),
        previous.alias("prev_revenue"),
        F.when(previous != 0, (total - previous) * 100 / previous).alias("growth_pct"),
    )


# ---------------------------------------------------------------- customers and cohorts


def customer_months(valid: DataFrame) -> DataFrame:
    """One row per customer and month with valid orders, with its cohort month.

    Columns: customer_id, country (if valid has it), year_month, m (month number), orders, revenue,
    cohort_m, cohort_month, months_since. All orders of one customer_id share its
    country. The cohort is the month of the customer's first valid order.
    """
    country = [F.first("country").alias("country")] if "country" in valid.columns else []
    per_month = valid.groupBy("customer_id", "year_month").agg(
        *country,
        F.min(month_index("order_date")).alias("m"),
        F.sum("orders").alias("orders"),
        _revenue().alias("revenue"),
    )
    cohort = Window.partitionBy("customer_id")
    return (
        per_month.withColumn("cohort_m", F.min("m").over(cohort))
        .withColumn("cohort_month", F.min("year_month").over(cohort))
        .withColumn("months_since", (F.col("m") - F.col("cohort_m")).cast("int"))
    )


def customer_cohorts(valid: DataFrame) -> DataFrame:
    """Month and day of each ordering customer's first valid order."""
    first = valid.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return first.select("customer_id", F.date_format("first_order_date", "yyyy-MM").alias("cohort_month"), "first_order_date")


def cohort_cells(valid: DataFrame) -> DataFrame:
    """Active customers, orders and revenue per cohort month and months since. Each customer
    adds to them on its own, so cells of different customers can be summed."""
    return customer_months(valid).groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    )


def cohort_activity(valid: DataFrame) -> DataFrame:
    """Per cohort month and months since: active customers, size, retention, orders, revenue."""
    return cohort_report(cohort_cells(valid))


def cohort_report(cells: DataFrame) -> DataFrame:
    """cohort_cells with each cohort's size and retention."""
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
        "order_count",
        F.col("revenue").cast("double").alias("total_revenue"),
    )


def cohort_retention_by_country(valid: DataFrame) -> DataFrame:
    """Cohort retention split by the customers' country."""
    cells = customer_months(valid).groupBy("country", "cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("country", "cohort_month")
    )
    return cells.withColumn("cohort_size", size).select(
        "country",
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
    )


def new_vs_returning_revenue(valid: DataFrame) -> DataFrame:
    """Monthly revenue per country from customers in their first month vs returning ones."""
    months = customer_months(valid)
    is_new = F.col("months_since") == 0
    agg = months.groupBy("country", "year_month").agg(
        F.sum(F.when(is_new, F.col("revenue")).otherwise(F.lit(0))).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("revenue")).otherwise(F.lit(0))).alias("returning_revenue"),
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_customers"),
    )
    return agg.select(
        "country",
        "year_month",
        F.col("new_revenue").cast("double").alias("new_revenue"),
        F.col("returning_revenue").cast("double").alias("returning_revenue"),
        "new_customers",
        "returning_customers",
    )


def customer_order_summary(valid: DataFrame) -> DataFrame:
    """Lifetime summary of each ordering customer's valid orders."""
    return valid.groupBy("customer_id").agg(
        F.first("country").alias("country"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("orders").alias("order_count"),
        _revenue().cast("double").alias("total_revenue"),
        F.date_format(F.min("order_date"), "yyyy-MM").alias("cohort_month"),
    )


def top_customers(valid: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the highest valid revenue (ties by customer_id), ranked 1..n.

    Each task keeps only its own top n before the final merge, so the ranking never
    sorts the whole customer base in one place.
    """
    per_customer = valid.groupBy("customer_id").agg(
        F.first("country").alias("country"), _revenue().alias("revenue"), F.sum("orders").alias("order_count")
    )
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "customer_id",
        "country",
        F.col("revenue").cast("double").alias("total_revenue"),
        "order_count",
    )


def status_mix_monthly(sums: DataFrame) -> DataFrame:
    """Order counts and amounts per country, month and status, from customer sums of all
    staged orders."""
    return sums.groupBy("country", "year_month", "status").agg(
        F.sum("orders").alias("order_count"),
        _revenue().cast("double").alias("amount_sum"),
        F.sum("missing_amounts").alias("missing_amount_count"),
    )


def refund_rate_monthly(sums: DataFrame, refunded_status: str = "refunded") -> DataFrame:
    """Per country and month of staged orders: orders, refunded orders, refunded amount
    (non-null amounts) and the share of orders whose newest status is a refund."""
    refunded = F.col("status") == refunded_status
    agg = sums.groupBy("country", "year_month").agg(
        F.sum("orders").alias("order_count"),
        F.coalesce(F.sum(F.when(refunded, F.col("orders"))), F.lit(0)).alias("refunded_orders"),
        F.coalesce(F.sum(F.when(refunded, F.col("revenue"))), F.lit(0)).cast("double").alias("refunded_amount"),
    )
    return agg.withColumn("refund_rate", F.col("refunded_orders") / F.col("order_count"))


def monthly_active_customers(valid: DataFrame) -> DataFrame:
    """Exact number of distinct ordering customers per country and month."""
    return valid.groupBy("country", "year_month").agg(F.count_distinct("customer_id").alias("active_customers"))


def approx_monthly_active_customers(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per country and month, from mergeable sketches.

    HyperLogLog sketches are built map-side and merged, so no task holds a set of
    customer ids. With 2**14 buckets the relative error is about 0.8%, and small
    counts are kept as exact lists of hashed ids inside the sketch.
    """
    return valid.groupBy("country", "year_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("active_customers_approx")
    )


def order_value_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid order value per country and month.

    percentile_approx keeps a bounded summary per group and returns actual amounts
    whose rank is within n/accuracy of the exact rank.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("country", "year_month").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q")).select(
        "country",
        "year_month",
        "order_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def orphan_order_impact(valid: DataFrame) -> DataFrame:
    """Per month: valid orders and revenue with no known customer, and their share."""
    orphan = ~F.col("has_customer")
    agg = valid.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("orders"))), F.lit(0)).alias("orphan_orders"),
        F.coalesce(F.sum(F.when(orphan, F.col("revenue"))), F.lit(0)).alias("orphan"),
        _revenue().alias("total"),
    )
    return agg.select(
        "year_month",
        "orphan_orders",
        F.col("orphan").cast("double").alias("orphan_revenue"),
        F.col("total").cast("double").alias("total_revenue"),
        (F.col("orphan").cast("double") / F.col("total").cast("double")).alias("orphan_share"),
    )


def monthly_revenue_by_canonical_customer(
    valid: DataFrame,
    staged_customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    countries: DataFrame | None = None,
) -> DataFrame:
    """Monthly revenue per country, counting customers who share an email as their canonical one.

    Each order moves to the canonical customer's country; orders of unknown customers
    stay under the unknown-country label. The canonical customer's country is looked up
    in `countries` (customer_id, country), by default the staged customers themselves;
    passing the raw customer table avoids computing the staged customers twice.
    """
    source = countries if countries is not None else staged_customers
    canonical_country = source.select(
        F.col("customer_id").alias("canonical_customer_id"), country_or_unknown(F.col("country"), rules).alias("cc")
    )
    mapping = staged_customers.select("customer_id", "canonical_customer_id").join(
        canonical_country, "canonical_customer_id", "left"
    ).select("customer_id", F.col("cc").alias("canonical_country"))
    per_month = valid.groupBy("customer_id", "year_month").agg(_revenue().alias("revenue"), F.sum("orders").alias("orders"))
    moved = per_month.join(mapping, "customer_id", "left").withColumn(
        "country", F.coalesce("canonical_country", F.lit(rules.unknown_country))
    )
    return monthly_revenue(moved)


def mart_consistency(mart: DataFrame, valid: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row comparing the mart's totals with the valid orders it should carry."""
    m = mart.agg(F.sum("total_revenue").alias("mart_revenue"), F.sum("order_count").alias("mart_orders"))
    v = valid.agg(_revenue().cast("double").alias("valid_revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("valid_orders"))
    mart_revenue = m.select("mart_revenue").scalar()
    mart_orders = m.select("mart_orders").scalar()
    out = v.select(
        mart_revenue.alias("mart_revenue"),
        F.coalesce(mart_orders, F.lit(0)).cast("long").alias("mart_orders"),
        "valid_revenue",
        "valid_orders",
    )
    close = F.abs(F.coalesce("mart_revenue", F.lit(0.0)) - F.coalesce("valid_revenue", F.lit(0.0))) <= F.lit(
        tolerance
    ) * F.greatest(F.abs(F.coalesce("valid_revenue", F.lit(0.0))), F.lit(1.0))
    return out.withColumn("matches", (F.col("mart_orders") == F.col("valid_orders")) & close)


def revenue_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two states of the monthly revenue mart side by side, 0 where one lacks the month."""
    sides = [
        mart.select("country", "year_month", F.col("total_revenue").alias(f"revenue_{name}"), F.col("order_count").alias(f"orders_{name}"))
        for mart, name in ((before, "before"), (after, "after"))
    ]
    joined = sides[0].join(sides[1], ["country", "year_month"], "full_outer")
    values = ("revenue_before", "revenue_after", "orders_before", "orders_after")
    return joined.select("country", "year_month", *(F.coalesce(v, F.lit(0)).alias(v) for v in values))
