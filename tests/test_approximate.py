"""Approximate metrics stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import marts

from conftest import data_dir


def test_approx_active_customers_within_five_percent_and_exact_when_small(spark):
    folder = data_dir("sf0.01")
    exact = {(r.country, r.year_month): r.active_customers for r in jobs.monthly_active_customers(spark, folder).collect()}
    approx = {
        (r.country, r.year_month): r.active_customers_approx
        for r in jobs.approx_monthly_active_customers(spark, folder).collect()
    }
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_counts_are_exact_for_every_small_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 99 + 1).alias("g"), F.col("id"))
    sized = df.where(F.col("id") % 99 < F.col("g"))  # group g keeps ~g distinct ids below 100
    valid = sized.select(F.lit("X").alias("country"), F.col("g").cast("string").alias("year_month"),
                         F.col("id").cast("string").alias("customer_id"))
    exact = {r.year_month: r.active_customers for r in marts.monthly_active_customers(valid).collect()}
    approx = {r.year_month: r.active_customers_approx for r in marts.approx_monthly_active_customers(valid).collect()}
    assert approx == exact


def test_quantiles_are_group_values_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    valid = jobs.enrich_orders(spark, folder).where("is_valid")
    amounts = {}
    for r in valid.select("country", "year_month", F.col("total_amount").cast("double").alias("a")).collect():
        amounts.setdefault((r.country, r.year_month), []).append(r.a)
    for r in jobs.order_value_quantiles(spark, folder).collect():
        values = sorted(amounts[(r.country, r.year_month)])
        n = len(values)
        assert r.order_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an amount of the group"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
