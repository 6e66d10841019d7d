"""Customer history, revenue at past closes and shared baskets, against small cases by hand."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from tidemark import schemas
from tidemark.operators import baskets, enrichment, history, restatement, staging

import fixtures


def _history(spark):
    return history.customer_history(fixtures.raw_customers(spark), spark.createDataFrame(fixtures.CUSTOMER_CHANGES, schemas.RAW_CUSTOMER_CHANGES))


def test_versions_follow_the_changes(spark):
    day = lambda month, d: dt.date(2024, month, d)
    versions = {}
    for r in _history(spark).orderBy("customer_id", "version").collect():
        versions.setdefault(r.customer_id, []).append(tuple(r)[1:])
    assert versions == {
        "c1": [
            (1, "US", None, day(1, 10), False), (2, "FR", day(1, 10), day(2, 15), False),
            (3, None, day(2, 15), day(3, 1), False), (4, "US", day(3, 1), None, True),
        ],
        "c2": [(1, "JP", None, day(1, 15), False), (2, "ZZ", day(1, 15), None, True)],
        "c3": [(1, "US", None, None, True)],
        "c4": [(1, "DE", None, None, True)],
        "c5": [(1, "DE", None, None, True)],
        "c9": [(1, "IT", day(3, 9), None, True)],
    }


def test_orders_take_the_country_of_their_day(spark):
    orders = staging.dated_orders(fixtures.raw_orders(spark, (1,)))
    sums = enrichment.customer_sums(orders.where(staging.is_valid_order()))
    found = {(r.customer_id, r.order_date.isoformat()): r.country for r in history.with_countries_then(sums, _history(spark)).collect()}
    assert found == {
        ("c1", "2024-01-01"): "US", ("c3", "2024-01-30"): "US", ("c1", "2024-01-31"): "FR", ("c2", "2024-02-10"): "ZZ",
        ("c9", "2024-03-08"): "UNKNOWN", ("c1", "2024-03-31"): "US", ("c2", "2024-01-15"): "ZZ",
    }


def test_closes_show_what_was_known_then(spark):
    closes = {(r.close_date.month, r.year_month): (float(r.total_revenue), r.order_count, float(r.revenue_change))
              for r in restatement.revenue_restatement(fixtures.raw_orders(spark)).collect()}
    # Loaded in February and April; March has a close of its own, and February loses its order.
    assert closes == {
        (2, "2024-01"): (195.0, 4, 195.0), (2, "2024-02"): (80.0, 1, 80.0), (2, "2024-03"): (285.0, 2, 285.0),
        (3, "2024-01"): (195.0, 4, 0.0), (3, "2024-02"): (80.0, 1, 0.0), (3, "2024-03"): (285.0, 2, 0.0),
        (4, "2024-01"): (170.0, 3, -25.0), (4, "2024-02"): (0.0, 0, -80.0), (4, "2024-03"): (325.0, 4, 40.0),
    }
    assert restatement.revenue_restatement(fixtures.raw_orders(spark, ())).count() == 0


def test_large_baskets_are_split_without_losing_pairs(spark):
    rng = random.Random(2)
    sizes = [1, 2, 3, 5, 9, 40]
    contents = {f"o{i}": rng.sample([f"p{k:02d}" for k in range(50)], n) for i, n in enumerate(sizes)}
    rows = spark.createDataFrame([(o, p) for o, products in contents.items() for p in products], "order_id string, product_id string")
    held = Counter(p for products in contents.values() for p in products)
    pairs = Counter(pair for products in contents.values() for pair in combinations(sorted(products), 2))
    expected = {(a, b, n, held[a], held[b], round(n * len(sizes) / (held[a] * held[b]), 9)) for (a, b), n in pairs.items()}
    for shelf in (1, 4, 64):
        found = baskets.products_bought_together(rows, shelf).collect()
        assert {(*tuple(r)[:5], round(r.lift, 9)) for r in found} == expected and len(found) == len(expected)
