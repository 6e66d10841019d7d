"""A stored build that takes in new orders and customer changes, night after night.

Every run adds to the stored tables only what the new rows change:

1. Each arriving order is compared with its stored newest version. The difference between the
   two is what the order adds to or takes from its customer's revenue of a day.
2. Arriving customer changes are compared with the stored countries. A customer who moves
   takes all earlier orders along.
3. For the customers concerned, and no others, the daily sums before and after the run are
   put side by side. Their difference corrects the revenue per country and day and the cohorts.
4. Affected months of the monthly mart are written anew; rolling revenue and growth follow from
   the revenue per country and day, whose size depends on the calendar and not on the orders.

So a run costs what its rows and their customers need, apart from looking up the order ids and
from the checks, which read the staged orders. All tables switch in one step at the end (see
sources.snapshots). Sums are exact decimals, so any number of runs ends where a full build does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import month_label, parse_amount, parse_date
from tidemark.operators import checks, history, marts, staging, versions
from tidemark.operators.enrichment import country_or_unknown
from tidemark.operators.joins import hashes_of, likely_in, marks, repeated_hashes, with_marked
from tidemark.plans.build import standard_checks
from tidemark.plans.steps import run_concurrently
from tidemark.rules import DEFAULT_RULES, Rules
from tidemark.sources.snapshots import Snapshots
from tidemark.sources.storage import Scratch

REVENUE = "decimal(38,2)"


TABLES = {
    # Kept as logs: what they hold is the newest, or the sum, of their rows.
    "orders": schemas.RAW_ORDERS,
    "superseded": schemas.RAW_ORDERS,
    "withdrawn": schemas.RAW_ORDERS,
    "customers": "customer_id string, day date, loaded_at timestamp, country string",
    "customer_days": f"customer_id string, order_date date, orders long, revenue {REVENUE}",
    # Replaced, as a whole or by month.
    "country_days": f"country string, order_date date, year_month string, orders long, revenue {REVENUE}",
    "cohort_cells": f"cohort_month string, months_since int, active_customers long, order_count long, revenue {REVENUE}",
    "monthly_revenue": schemas.MONTHLY_REVENUE,
    "rolling_revenue": "country string, order_date date, daily_revenue double, rolling_revenue double",
    "revenue_growth": "country string, year_month string, total_revenue double, prev_revenue double, growth_pct double",
    "cohort_activity": (
        "cohort_month string, months_since int, active_customers long, cohort_size long, retention_rate double,"
        " order_count long, total_revenue double"
    ),
    "check_report": "check_name string, severity string, failures long, passed boolean",
}


def _newest_orders(rows: DataFrame) -> DataFrame:
    return versions.newest_of_table(rows)


def _newest_customers(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("customer_id").agg(F.max(F.struct("day", "loaded_at", "country")).alias("c"))
    return newest.select("customer_id", "c.*")


def _summed_days(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy("customer_id", "order_date").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    return sums.where("orders <> 0 or revenue <> 0")


class RefreshedBuild:
    """The build in folder `root`, started empty or continued."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> None:
        self.spark, self.rules = spark, rules
        self.tables = Snapshots(spark, root, TABLES)

    # -- reading

    def newest_orders(self) -> DataFrame:
        """The newest raw version of every order so far."""
        return _newest_orders(self.tables.read("orders"))

    def staged(self) -> DataFrame:
        """Staged orders."""
        return staging.stage_newest(self.newest_orders(), self.rules)

    def quarantine(self) -> DataFrame:
        """Every raw row that is not staged, with its reason."""
        superseded = self.tables.read("superseded").withColumn("reason", F.lit("superseded"))
        issue = staging.date_issue(parse_date("order_date"), self.rules)
        return superseded.unionByName(self.newest_orders().withColumn("reason", issue).where("reason is not null"))

    def mart(self, name: str = "monthly_revenue") -> DataFrame:
        """One of the marts: monthly_revenue, rolling_revenue, revenue_growth, cohort_activity."""
        return self.tables.read(name)

    def check_report(self) -> DataFrame:
        """The checks of the last run; it failed if one of severity 'error' did not pass."""
        return self.tables.read("check_report")

    # -- changing

    def refresh(self, orders: DataFrame, customers: DataFrame, changes: DataFrame, run: str, full: bool = False) -> bool:
        """Take in raw orders, customers and customer changes that no earlier run has had.

        Each may be empty. A run that is already done is skipped, and False returned. With
        `full`, everything stored is built anew from the given rows alone.
        """
        if run in self.tables.runs and not full:
            return False
        if full:
            self.tables.clear()
        try:
            with Scratch(self.spark) as scratch:
                self._take_in(scratch, orders.select(*schemas.RAW_ORDER_COLUMNS), history.dated_countries(customers, changes))
            self._check()
            self.tables.commit(run)
        except BaseException:
            self.tables.abandon()
            raise
        return True

    def withdraw(self, files: DataFrame) -> bool:
        """Take all rows of landing files back out. `files` names them in column source_file.

        An order whose newest version goes falls back to the newest that is left, or vanishes.
        Every table then holds what a build without these rows would. The rows themselves are
        kept in the table `withdrawn`. Returns False, with nothing changed, if no stored row is
        of these files. Rows of the same name that a later run takes in count again.
        """
        names = files.select("source_file").where("source_file is not null").distinct()
        try:
            with Scratch(self.spark) as scratch:
                fallen = scratch.keep(self.newest_orders().join(names, "source_file", "left_semi"), "fallen-orders")
                older = self.tables.read("superseded")
                gone = fallen.unionByName(older.join(names, "source_file", "left_semi"))
                if gone.isEmpty():
                    return False
                self.tables.add("withdrawn", gone, lambda rows: rows)
                self._fall_back(scratch, fallen, older.join(names, "source_file", "left_anti"))
            self._check()
            self.tables.commit(f"withdrawn-{uuid.uuid4().hex}")
        except BaseException:
            self.tables.abandon()
            raise
        return True

    def _fall_back(self, scratch: Scratch, fallen: DataFrame, older: DataFrame) -> None:
        """Replace the newest versions in `fallen` by the newest of the `older` rows, if any."""
        ids = fallen.select("order_id")
        candidates = scratch.keep(versions.marked_repeats(older.join(ids, "order_id", "left_semi")), "older-versions")
        successors = candidates.where("is_newest")
        left = candidates.withColumn("n", F.col("copies") - F.col("is_newest").cast("long"))
        staying = older.join(ids, "order_id", "left_anti").unionByName(versions.repeat_rows(left.select("row", "n"), "n").select(*versions.unpack()))
        orders = self.newest_orders().join(ids, "order_id", "left_anti").unionByName(successors.select(*versions.unpack()))
        before = fallen.select("order_id", versions.row_struct().alias("before"))
        replaced = before.join(successors.select(F.col("row.order_id").alias("order_id"), "row"), "order_id", "left")
        days, *_ = run_concurrently(
            lambda: scratch.keep(self._changed_days(replaced), "changed-days"),
            lambda: self.tables.replace("superseded", staying),
            lambda: self.tables.replace("orders", orders),
        )
        self._update_marts(scratch, days, self.spark.createDataFrame([], "customer_id string, country_now string, country_before string"))

    def _take_in(self, scratch: Scratch, arriving: DataFrame, dated: DataFrame) -> None:
        (new, several, touched), moved = run_concurrently(
            lambda: self._compared_orders(scratch, arriving),
            lambda: scratch.keep(self._moved_customers(dated), "moved-customers"),
        )
        newer = new.unionByName(touched.where("before is null or before <> row"))
        days, *_ = run_concurrently(
            lambda: scratch.keep(self._changed_days(newer), "changed-days"),
            lambda: self.tables.add("superseded", staging.superseded_rows(several, touched), lambda rows: rows),
            lambda: self.tables.add("orders", newer.select(*versions.unpack()), _newest_orders),
            lambda: self.tables.add("customers", moved.select("customer_id", "now.*"), _newest_customers),
        )
        self._update_marts(scratch, days, moved)

    def _update_marts(self, scratch: Scratch, days: DataFrame, moved: DataFrame) -> None:
        """Bring the marts up to date with changed customer days and customers who moved."""
        concerned = scratch.keep(self._before_and_after(days, moved), "customers-concerned")
        run_concurrently(
            lambda: self.tables.add("customer_days", days, _summed_days),
            lambda: self._update_revenue(scratch, concerned),
            lambda: self._update_cohorts(concerned),
        )

    def _compared_orders(self, scratch: Scratch, arriving: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """New orders that arrive in one row, all other arriving rows, and the orders of these.

        Orders have their newest version `row` and the stored one, `before`. Only rows of orders
        that are stored or have several rows are compared, so a first run moves few of them.
        """
        known = scratch.keep(likely_in(self.tables.read("orders"), arriving, "order_id"), "known-orders")
        found = scratch.keep(marks(repeated_hashes(arriving, "order_id").union(hashes_of(known, "order_id"))), "compared-ids")
        rows = with_marked(arriving, found, "order_id", "several")
        several = scratch.keep(rows.where("several").drop("several"), "compared-rows")
        touched = scratch.keep(self._touched_orders(several, known), "touched-orders")
        packed = versions.row_struct()
        new = rows.where("not several").select("order_id", packed.alias("row"), F.lit(None).cast(touched.schema["before"].dataType).alias("before"))
        return new, several, touched

    def _touched_orders(self, arriving: DataFrame, known: DataFrame) -> DataFrame:
        """order_id, newest version `row` and stored version `before` of every arriving order."""
        packed = versions.row_struct()
        stored = known.join(arriving.select("order_id").distinct(), "order_id", "left_semi")
        both = arriving.select(packed.alias("row")).unionByName(
            stored.select(packed.alias("row"), versions.rank_key(packed).alias("before")), allowMissingColumns=True
        )
        newest = both.groupBy(F.col("row.order_id").alias("order_id")).agg(
            F.max(versions.rank_key(F.col("row"))).alias("newest"), F.max("before").alias("before")
        )
        return newest.select("order_id", "newest.row", F.col("before.row").alias("before"))

    def _moved_customers(self, dated: DataFrame) -> DataFrame:
        """Customers with a newer record: customer_id, the record `now`, and both countries."""
        arriving = dated.select("customer_id", "day", "change.*")
        stored = self.tables.read("customers").join(arriving.select("customer_id").distinct(), "customer_id", "left_semi")
        record = F.struct("day", "loaded_at", "country")
        both = arriving.select("customer_id", record.alias("now")).unionByName(
            stored.select("customer_id", record.alias("now"), record.alias("before")), allowMissingColumns=True
        )
        newest = both.groupBy("customer_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
        return newest.where("before is null or before <> now").select(
            "customer_id", "now", self._label("now.country").alias("country_now"), self._label("before.country").alias("country_before")
        )

    def _label(self, country: str) -> Column:
        return country_or_unknown(F.col(country), self.rules)

    def _changed_days(self, newer: DataFrame) -> DataFrame:
        """What orders with a newer version add to or take from their customers' days."""

        def earned(row: Column, sign: int) -> Column:
            return F.struct(
                row["customer_id"].alias("customer_id"), staging.revenue_day(row, self.rules).alias("order_date"),
                F.lit(sign).cast("long").alias("orders"), (parse_amount(row["total_amount"]) * sign).alias("revenue"),
            )

        sides = F.array(earned(F.col("before"), -1), earned(F.col("row"), 1))
        return _summed_days(newer.select(F.explode(sides).alias("s")).select("s.*").where("order_date is not null"))

    def _before_and_after(self, days: DataFrame, moved: DataFrame) -> DataFrame:
        """Daily sums of every customer with changed days or another country, before and after
        this run, each with the country of that time. `after` tells the two apart."""
        ids = days.select("customer_id").union(moved.where("country_now <> country_before").select("customer_id")).distinct()
        before = self.tables.read("customer_days").join(ids, "customer_id", "left_semi")
        after = before.unionByName(days).withColumn("after", F.lit(True))
        sums = before.withColumn("after", F.lit(False)).unionByName(after).groupBy("customer_id", "order_date", "after").agg(
            F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue")
        )
        # This run's customers are in the table by now; those who moved had another country before.
        now = _newest_customers(self.tables.read("customers").join(ids, "customer_id", "left_semi"))
        now = now.select("customer_id", self._label("country").alias("country"))
        countries = now.join(moved.select("customer_id", "country_before"), "customer_id", "left")
        country = F.when(F.col("after"), F.col("country")).otherwise(F.coalesce("country_before", "country"))
        return sums.where("orders > 0").join(countries, "customer_id", "left").select(
            "customer_id", "order_date", month_label("order_date").alias("year_month"), "after", "orders", "revenue",
            F.coalesce(country, F.lit(self.rules.unknown_country)).alias("country"),
        )

    def _update_revenue(self, scratch: Scratch, concerned: DataFrame) -> None:
        sign = F.when(F.col("after"), 1).otherwise(-1)
        change = concerned.groupBy("country", "order_date", "year_month").agg(
            F.sum(F.col("orders") * sign).alias("orders"), F.sum(F.col("revenue") * sign).cast(REVENUE).alias("revenue")
        )
        change = scratch.keep(change.where("orders <> 0 or revenue <> 0"), "changed-country-days")
        months = [r[0] for r in change.select("year_month").distinct().collect()]
        if months:
            days = self.tables.read("country_days", months).unionByName(change).groupBy("country", "order_date", "year_month").agg(
                F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue")
            )
            self.tables.replace_parts("country_days", days.where("orders > 0"), "year_month", months)
            monthly = marts.monthly_revenue(self.tables.read("country_days", months))
            every_day = self.tables.read("country_days")
            run_concurrently(
                lambda: self.tables.replace_parts("monthly_revenue", monthly, "year_month", months),
                lambda: self.tables.replace("rolling_revenue", marts.rolling_revenue(every_day)),
                lambda: self.tables.replace("revenue_growth", marts.month_over_month(every_day)),
            )

    def _update_cohorts(self, concerned: DataFrame) -> None:
        sums = ("active_customers", "order_count", "revenue")
        after, before = (marts.cohort_cells(concerned.where(side)) for side in ("after", "not after"))
        cells = self.tables.read("cohort_cells").unionByName(after)
        cells = cells.unionByName(before.select("cohort_month", "months_since", *((-F.col(c)).alias(c) for c in sums)))
        cells = cells.groupBy("cohort_month", "months_since").agg(*(F.sum(c).alias(c) for c in sums)).where("active_customers > 0")
        self.tables.replace("cohort_cells", cells.withColumn("revenue", F.col("revenue").cast(REVENUE)))
        self.tables.replace("cohort_activity", marts.cohort_report(self.tables.read("cohort_cells")))

    def _check(self) -> None:
        """Run the check suite over the tables as they will be, and keep its report with them."""
        suite = standard_checks(self.staged(), self.tables.read("customers"), self.mart(), self.rules)
        self.tables.replace("check_report", checks.check_report(suite))
