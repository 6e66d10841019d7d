import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force(rows):
    """Rows must have distinct ids; components are taken as the single-precision table holds them."""
    usable = {}
    for vec_id, label, vector, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    result = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, own = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, lab == label) for i, (lab, v) in usable.items() if i != anchor)
        for positive_score, positive, _ in [s for s in scored if s[2]][:5]:
            band = [s for s in scored if not s[2] and 50 * -positive_score <= 100 * -s[0] <= 95 * -positive_score]
            result += [(anchor, positive, r, i, -positive_score, -s) for r, (s, i, _) in enumerate(band[:3], 1)]
    return sorted(result)


def made_up_rows(n, dimensions, clustered):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(6)]
    rows = []
    for i in range(n):
        vector = [(c * 3 if clustered else 0) + rng.randint(-64, 64) / 64 for c in rng.choice(centres)]
        rows.append((i, rng.randrange(4), vector, 1))
    return rows


@pytest.mark.parametrize("clustered", [False, True])
def test_equals_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "SCORED_AT_ONCE", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rows = made_up_rows(500, 7, clustered)
    rows += [(i, 1, rows[3][2], 1) for i in range(1000, 1030)]  # many equal vectors
    rows += [(2000, None, rows[0][2], 1), (2010, 1, None, 1), (2020, 1, [1.0, None] + [0.5] * 5, 1), (2030, 2, [math.nan] * 7, 1)]
    rows += [(2040, 2, [math.inf] * 7, 1), (2050, 2, [1.0, 2.0], 1), (2060, 3, [], 1), (None, 1, rows[0][2], 1), (2070, 1, [0.0] * 7, 1)]
    got = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_large_components_are_exact(spark):
    rows = [(i, i % 2, [60_000.0 + i * 64, 1.0 - i], 1) for i in range(40)]
    got = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_repeated_ids_and_empty_tables(spark):
    rows = made_up_rows(60, 4, False)
    got = mine_hard_negatives(vectors(spark, rows + rows[:20]), F.col("vec_id") % 10 == 0)
    assert got.where("anchor_id = positive_id or anchor_id = negative_id").count() == 0
    assert got.where("rank > 3").count() == 0
    assert mine_hard_negatives(vectors(spark, []), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(vectors(spark, rows), F.lit(None).cast("boolean")).count() == 0
