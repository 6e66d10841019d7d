"""Data-quality checks. Each returns the violating rows; an empty result means pass.

A suite turns checks into a report of one row per check with its failure count and
verdict; a failing check at severity 'error' fails the run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import lookup_join
from tidemark.rules import DEFAULT_RULES, Rules


def positive_amount(model: DataFrame, column_name: str) -> DataFrame:
    """Values of one column that are zero, negative or null; repeats kept."""
    c = F.col(column_name)
    return model.where((c <= 0) | c.isNull()).select(column_name)


def completed_positive(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed orders whose amount is null or not above zero."""
    amount = F.col("total_amount")
    return staged.where((F.col("status") == rules.completed_status) & ((amount <= 0) | amount.isNull())).select(
        "order_id", "total_amount", "status"
    )


def duplicates(df: DataFrame, cols: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Values of a single or composite key held by more than one row, with their counts.

    Null forms one group. The count is combined map-side, so a hot key costs nothing.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """order_id values that occur more than once, with their number of rows."""
    return duplicates(orders, ["order_id"])


def not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of cols."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def relationships(
    child: DataFrame, col: str, parent: DataFrame, parent_col: str, hot_source: DataFrame | None = None
) -> DataFrame:
    """Child rows whose non-null key matches no parent key (null keys belong to not_null).

    The parent keys are reduced to distinct values and looked up with the skew-safe
    lookup join, so a child key held by a large share of rows (a bulk buyer's orders)
    is never checked in one task.
    """
    keys = (
        parent.select(F.col(parent_col).alias(col))
        .where(F.col(col).isNotNull())
        .distinct()
        .withColumn("_parent_found", F.lit(True))
    )
    present = child.where(F.col(col).isNotNull())
    looked_up = lookup_join(present, keys, col, hot_source=hot_source)
    return looked_up.where(F.col("_parent_found").isNull()).drop("_parent_found")


@dataclass(frozen=True)
class Check:
    """A named check: a lazily built frame of violating rows, and its severity."""

    name: str
    violations: Callable[[], DataFrame]
    severity: str = "error"
    count_column: str | None = None


@dataclass(frozen=True)
class Declaration:
    """A check that a user declares for a table: a kind from CHECK_KINDS or one of their own."""

    name: str
    kind: str
    table: str
    columns: tuple[str, ...]
    severity: str = "error"
    parent: tuple[str, str] | None = None  # table and column, for relationships


Tables = Mapping[str, DataFrame]
CHECK_KINDS: dict[str, Callable[[Tables, Declaration], DataFrame]] = {
    "positive_amount": lambda tables, d: positive_amount(tables[d.table], d.columns[0]),
    "unique": lambda tables, d: duplicates(tables[d.table], d.columns),
    "not_null": lambda tables, d: not_null(tables[d.table], d.columns),
    "relationships": lambda tables, d: relationships(tables[d.table], d.columns[0], tables[d.parent[0]], d.parent[1]),
}


def declared_checks(
    tables: Tables,
    declarations: Sequence[Declaration],
    own_kinds: Mapping[str, Callable[[Tables, Declaration], DataFrame]] | None = None,
) -> list[Check]:
    """The declared checks as a suite. own_kinds adds kinds: functions that return violating rows."""
    kinds = CHECK_KINDS | dict(own_kinds or {})
    return [Check(d.name, lambda d=d: kinds[d.kind](tables, d), d.severity) for d in declarations]


def check_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: check_name, severity, failures, passed.

    failures is the number of violating rows, or the sum of count_column when a check
    reports groups (such as duplicated keys counted by rows).
    """
    rows = []
    for check in checks:
        v = check.violations()
        failures = F.count(F.lit(1)) if check.count_column is None else F.coalesce(F.sum(check.count_column), F.lit(0))
        rows.append(
            v.agg(failures.cast("long").alias("failures")).select(
                F.lit(check.name).alias("check_name"), F.lit(check.severity).alias("severity"), "failures"
            )
        )
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_error_checks(report: DataFrame) -> DataFrame:
    """Report rows of failed checks at severity 'error'; any row fails the run."""
    return report.where((F.col("severity") == "error") & ~F.col("passed"))


class ChecksFailed(RuntimeError):
    """Raised when a check at severity 'error' finds violations."""
