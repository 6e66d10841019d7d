"""Order lines against results worked out by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tidemark import schemas
from tidemark.operators import checks, lines

import fixtures


def _tables(spark):
    raw = spark.createDataFrame(fixtures.ORDER_LINES, schemas.RAW_ORDER_LINES)
    return raw, lines.stage_order_lines(raw, spark.createDataFrame(fixtures.PRODUCTS, schemas.RAW_PRODUCTS))


def test_staged_and_quarantined_lines_add_up(spark):
    raw, staged = _tables(spark)
    reasons = Counter(r.reason for r in lines.quarantined_lines(raw).collect())
    assert reasons == {"repeated": 1, "bad_quantity": 3, "bad_price": 1}
    assert staged.count() + sum(reasons.values()) == raw.count()
    assert {(r.order_id, r.category, r.line_amount) for r in staged.collect()} == {
        ("o01", "Sports", Decimal("80.00")), ("o01", "Home", Decimal("20.00")), ("o02", "Home", Decimal("49.99")),
        ("o03", "UNKNOWN", Decimal("20.00")), ("o12", "UNKNOWN", Decimal("255.00")), ("o99", "Sports", Decimal("9.00")),
    }


def test_revenue_and_reconciliation(spark):
    _, staged = _tables(spark)
    valid = lines.valid_order_amounts(fixtures.raw_orders(spark))
    assert {tuple(r) for r in lines.revenue_by_category(staged, valid).collect()} == {
        ("Sports", "2024-01", 80.0, 2, 1), ("Home", "2024-01", 69.99, 2, 2),
        ("UNKNOWN", "2024-01", 20.0, 4, 1), ("UNKNOWN", "2024-03", 255.0, 3, 1),
    }
    found = {r.order_id: r for r in lines.order_total_reconciliation(staged, valid).collect()}
    assert {k: r.issue for k, r in found.items()} == {"o02": "amount_differs", "o11": "no_lines", "o13": "no_lines", "o14": "no_lines"}
    assert found["o02"].difference == Decimal("0.01") and found["o02"].order_date == dt.date(2024, 1, 30)


def test_declared_checks_take_own_kinds(spark):
    raw, _ = _tables(spark)
    declared = [
        checks.Declaration("unique", "unique", "lines", ("order_id", "line_number")),
        checks.Declaration("known", "relationships", "lines", ("order_id",), "warn", ("orders", "order_id")),
        checks.Declaration("short", "longest", "lines", ("product_id",)),
    ]
    longest = {"longest": lambda tables, d: tables[d.table].where(f"length({d.columns[0]}) > 2")}
    suite = checks.declared_checks({"lines": raw, "orders": fixtures.raw_orders(spark)}, declared, longest)
    report = {r.check_name: (r.severity, r.failures, r.passed) for r in checks.check_report(suite).collect()}
    assert report == {"unique": ("error", 1, False), "known": ("warn", 1, False), "short": ("error", 0, True)}
