"""Reference SQL that states what a job returns, for testing jobs against a second engine.

The text is DuckDB SQL over views named like the raw tables.
Each job's statement is the shared steps in sql/orders_base.sql followed by the job's
own final SELECT in sql/<name>.sql.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


# Jobs whose result is stated by a statement of another name: loading jobs return
# the raw rows as delivered, incremental and streaming jobs must end where a full
# rebuild or a batch job does.
SAME_RESULT_AS = {
    "ingest_raw_orders": "raw_orders_as_loaded",
    "ingest_raw_customers": "raw_customers_as_loaded",
    "ingest_raw_products": "raw_products_as_loaded",
    "incremental_append": "distinct_raw_orders",
    "incremental_merge": "orders_dedup_latest",
    "csv_export": "orders_export_text",
    "monthly_revenue_rebuild": "monthly_revenue",
    "monthly_revenue_incremental": "monthly_revenue",
    "backfill_months": "monthly_revenue",
    "full_build_run": "monthly_revenue",
}


# Jobs over order lines; their statements also build on sql/lines_base.sql.
LINE_JOBS = {"stage_order_lines", "revenue_by_category", "order_total_reconciliation", "products_bought_together"}

# Jobs over the history of customers; their statements also build on sql/history_base.sql.
HISTORY_JOBS = {"customer_history_snapshot", "customer_country_history", "refresh_build_run"}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    own = {p.stem for p in SQL_FOLDER.glob("*.sql") if not p.stem.endswith("_base")}
    return sorted(own | set(SAME_RESULT_AS))


def statement(name: str) -> str:
    """Full reference statement of one job."""
    base = (SQL_FOLDER / "orders_base.sql").read_text()
    if name in LINE_JOBS:
        base += (SQL_FOLDER / "lines_base.sql").read_text()
    if name in HISTORY_JOBS:
        base += (SQL_FOLDER / "history_base.sql").read_text()
    return base + (SQL_FOLDER / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()
