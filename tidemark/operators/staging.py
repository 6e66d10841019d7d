"""Staging: typed, deduplicated and validly dated orders, customers and products.

Orders are deduplicated before the date filter: an order whose newest version is
badly dated is dropped, never replaced by an older, well-dated version. Every raw
order row ends up either staged or quarantined, so the two counts add up to the raw
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import clean_text, email_key, parse_amount, parse_date
from tidemark.operators import versions
from tidemark.operators.joins import lookup_join
from tidemark.rules import DEFAULT_RULES, Rules

STAGED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "currency",
    "updated_at",
    "is_amount_missing",
    "is_near_zero_cancelled",
)


# ---------------------------------------------------------------- orders


def typed_columns() -> list[Column]:
    """Typed order columns from raw text: dates and amount parsed, the rest unchanged."""
    return [
        F.col("order_id"),
        F.col("customer_id"),
        parse_date("order_date").alias("order_date"),
        F.col("status"),
        parse_amount("total_amount").alias("total_amount"),
        F.col("currency"),
        parse_date("updated_at").alias("updated_at"),
    ]


def orders_typed(raw: DataFrame) -> DataFrame:
    """One typed row per raw row; malformed dates and amounts become null."""
    return raw.select(typed_columns())


def date_issue(day: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """'invalid_date', 'future_date', 'old_date', or null for a day in the valid range."""
    return (
        F.when(day.isNull(), F.lit("invalid_date"))
        .when(day > F.lit(rules.valid_to), F.lit("future_date"))
        .when(day < F.lit(rules.valid_from), F.lit("old_date"))
    )


def in_range(day: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return day.between(F.lit(rules.valid_from), F.lit(rules.valid_to))


def order_date_flag(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every raw row tagged with its date problem (null when the day is valid)."""
    day = parse_date("order_date")
    return raw.select("order_id", "order_date", day.alias("order_day"), date_issue(day, rules).alias("date_issue"))


def order_date_filter(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed raw rows whose order day is in the valid range; no deduplication."""
    return orders_typed(raw).where(in_range(F.col("order_date"), rules))


def with_amount_flags(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds is_amount_missing and is_near_zero_cancelled (never null)."""
    amount = F.col("total_amount")
    near_zero = (F.col("status") == rules.cancelled_status) & amount.between(F.lit(0), F.lit(rules.near_zero_threshold))
    return typed.withColumn("is_amount_missing", amount.isNull()).withColumn(
        "is_near_zero_cancelled", F.coalesce(near_zero, F.lit(False))
    )


def orders_dedup_latest(raw: DataFrame) -> DataFrame:
    """The newest version of every order, typed, whatever its date."""
    return orders_typed(versions.newest_of_table(raw))


def stage_newest(newest_raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged rows from newest raw versions: keep in-range days, type, add amount flags."""
    typed = orders_typed(newest_raw).where(in_range(F.col("order_date"), rules))
    return with_amount_flags(typed, rules).select(*STAGED_ORDER_COLUMNS)


def stage_orders(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One typed, validly dated row per order: its newest version, with amount flags."""
    return stage_newest(versions.newest_of_table(raw), rules)


def dated_orders(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Newest version of each order if validly dated, with only what revenue depends on:
    customer_id, order_date, status, total_amount."""
    columns = ("customer_id", "order_date", "status", "total_amount")
    newest = versions.newest_versions(raw, columns)
    typed = newest.select("customer_id", parse_date("order_date").alias("order_date"), "status", parse_amount("total_amount").alias("total_amount"))
    return typed.where(in_range(F.col("order_date"), rules))


def quarantine_counts(marked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejected rows as (row, reason, rows) from distinct rows marked by version.

    Every copy except the kept newest is 'superseded'; the newest version itself is
    rejected with its date problem when its order day is not in the valid range. One
    pass over marked: each distinct row yields its (reason, rows) pairs.
    """
    lost = F.col("copies") - F.col("is_newest").cast("long")
    # The day has a column of its own, so that its text is parsed once a row.
    dated = marked.select("row", lost.alias("lost"), "is_newest", parse_date(F.col("row.order_date")).alias("day"))
    issue = F.when(F.col("is_newest"), date_issue(F.col("day"), rules))
    rejected = dated.select("row", "lost", issue.alias("issue")).where("lost > 0 or issue is not null")
    outcomes = F.array(
        F.struct(F.lit("superseded").alias("reason"), F.col("lost").alias("rows")),
        F.struct(F.col("issue").alias("reason"), F.col("issue").isNotNull().cast("long").alias("rows")),
    )
    return (
        rejected.select("row", F.explode(outcomes).alias("o"))
        .where(F.col("o.rows") > 0)
        .select("row", F.col("o.reason").alias("reason"), F.col("o.rows").alias("rows"))
    )


def orders_quarantine(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every rejected raw row, unchanged, with one reason.

    'superseded' for each row that is not the kept newest version (an identical repeat
    of the newest counts once as newest, once superseded); otherwise the newest
    version's date problem. Staged plus quarantined rows equal the raw rows.
    """
    return quarantine_from_marked(versions.marked_versions(raw), rules)


def staged_from_marked(marked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged orders from distinct raw rows marked by version (see versions.marked_versions)."""
    return stage_newest(marked.where("is_newest").select(*versions.unpack()), rules)


def quarantine_from_marked(marked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantined raw rows from distinct raw rows marked by version."""
    return versions.repeat_rows(quarantine_counts(marked, rules), "rows").select(*versions.unpack(), "reason")


def stage_orders_with_quarantine(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Staged orders and quarantined rows from one marking of the raw versions."""
    marked = versions.marked_versions(raw)
    return staged_from_marked(marked, rules), quarantine_from_marked(marked, rules)


def superseded_rows(arriving: DataFrame, touched: DataFrame) -> DataFrame:
    """Raw rows that arriving rows make superseded, or that are superseded themselves.

    `touched` has one row per arriving order: order_id, `row`, its newest version by now, and
    `before`, the newest one until now, if any. Every arriving copy but a winning one loses,
    and so does a stored version that is replaced.
    """
    one = F.lit(1).cast("long")
    delivered = arriving.select(versions.row_struct().alias("row"), one.alias("n"))
    # Counted by whole rows: an order with very many versions is no heavy key, and nothing is joined.
    won = touched.where("before is null or before <> row").select("row", (-one).alias("n"))
    replaced = touched.where("before <> row").select(F.col("before").alias("row"), one.alias("n"))
    lost = delivered.unionByName(won).unionByName(replaced).groupBy("row").agg(F.sum("n").alias("n"))
    return versions.repeat_rows(lost, "n").select(*versions.unpack())


def null_amount_policy(staged: DataFrame, policy: str, default: float = 0.0) -> DataFrame:
    """Apply one null-amount policy to staged orders.

    'drop' removes orders without an amount, 'default' fills in `default`, 'flag' keeps
    the null. Every policy keeps is_amount_missing so the decision stays visible.
    """
    missing = F.col("total_amount").isNull()
    df = staged.withColumn("is_amount_missing", missing)
    if policy == "drop":
        return df.where(~missing)
    if policy == "default":
        return df.withColumn("total_amount", F.coalesce("total_amount", F.lit(default).cast("decimal(18,2)")))
    if policy == "flag":
        return df
    raise ValueError(f"unknown null-amount policy: {policy}")


def null_amount_policies(staged: DataFrame) -> DataFrame:
    """All three null-amount policies side by side, told apart by `policy`."""
    missing = F.col("total_amount").isNull()
    filled = F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))
    outcomes = F.array(
        F.struct(F.lit("drop").alias("policy"), F.col("total_amount").alias("amount")),
        F.struct(F.lit("default").alias("policy"), filled.alias("amount")),
        F.struct(F.lit("flag").alias("policy"), F.col("total_amount").alias("amount")),
    )
    # One pass: every order gives a row per policy, and `drop` then drops.
    rows = staged.select("order_id", missing.alias("is_amount_missing"), F.explode(outcomes).alias("o"))
    return rows.where("not (is_amount_missing and o.policy = 'drop')").select(
        "o.policy", "order_id", F.col("o.amount").alias("total_amount"), "is_amount_missing"
    )


def near_zero_cancelled(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged orders with the near-zero cancelled flag."""
    return with_amount_flags(staged.select("order_id", "status", "total_amount"), rules).select(
        "order_id", "status", "total_amount", "is_near_zero_cancelled"
    )


def is_valid_order(rules: Rules = DEFAULT_RULES) -> Column:
    """Earned revenue: a revenue status and an amount above zero; never null."""
    return F.coalesce(
        F.col("status").isin(*rules.revenue_statuses) & (F.col("total_amount") > 0), F.lit(False)
    )


def revenue_day(row: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The order day of a packed raw row if it counts as earned revenue, else null."""
    day = parse_date(row["order_date"])
    counts = in_range(day, rules) & row["status"].isin(*rules.revenue_statuses) & (parse_amount(row["total_amount"]) > 0)
    return F.when(counts, day)


def order_derived_fields(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged orders with year_month and is_valid."""
    return staged.select(
        "order_id",
        "order_date",
        "status",
        "total_amount",
        F.date_format("order_date", "yyyy-MM").alias("year_month"),
        is_valid_order(rules).alias("is_valid"),
    )


# ---------------------------------------------------------------- customers


def email_groups(raw_customers: DataFrame) -> DataFrame:
    """One row per shared-able email key: members, distinct countries, canonical customer.

    The canonical customer has the earliest parsed created_at (null last), then the
    lowest customer_id. Map-side combined, so a hot address is no hot task.
    """
    created = parse_date("created_at")
    pick = F.struct(created.isNull().alias("no_date"), created.alias("created"), F.col("customer_id").alias("id"))
    return (
        raw_customers.where(email_key("email").isNotNull())
        .groupBy(email_key("email").alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.count_distinct("country").alias("country_count"),
            F.min(pick)["id"].alias("canonical_customer_id"),
        )
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Typed customers; shared emails flagged, each with one canonical customer.

    Customers are never dropped or merged: dropping one would orphan its orders.
    """
    customers = raw_customers.select(
        "customer_id",
        "email",
        email_key("email").alias("email_key"),
        "country",
        parse_date("created_at").alias("created_at"),
    )
    groups = email_groups(raw_customers).select("email_key", "customer_count", "canonical_customer_id")
    joined = lookup_join(customers, groups, "email_key", hot_source=customers)
    return joined.select(
        "customer_id",
        "email",
        "email_key",
        "country",
        "created_at",
        F.coalesce(F.col("customer_count") > 1, F.lit(False)).alias("is_duplicate_email"),
        F.coalesce("canonical_customer_id", "customer_id").alias("canonical_customer_id"),
    )


def customer_email_pick_one(raw_customers: DataFrame) -> DataFrame:
    """One customer per email key, the canonical one; customers without an email stay."""
    return (
        stage_customers(raw_customers)
        .where(F.col("customer_id") == F.col("canonical_customer_id"))
        .select("customer_id", "email", "email_key", "country", "created_at")
    )


def duplicate_email_groups(raw_customers: DataFrame) -> DataFrame:
    """Email keys held by two or more customers, with all member ids sorted."""
    created = parse_date("created_at")
    pick = F.struct(created.isNull().alias("no_date"), created.alias("created"), F.col("customer_id").alias("id"))
    return (
        raw_customers.where(email_key("email").isNotNull())
        .groupBy(email_key("email").alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.count_distinct("country").alias("country_count"),
            F.min(pick)["id"].alias("canonical_customer_id"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customer_count") > 1)
    )


# ---------------------------------------------------------------- products


def stage_products(raw_products: DataFrame) -> DataFrame:
    """Products with trimmed text (blank becomes null) and a parsed unit price."""
    return raw_products.select(
        "product_id",
        clean_text("name").alias("name"),
        clean_text("category").alias("category"),
        parse_amount("unit_price").alias("unit_price"),
    )
