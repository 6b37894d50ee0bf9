"""The approximate queries against exact brute-force answers and their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.plans.mart import current_mart

from .conftest import data_dir


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, size):
    source = data_dir(size)
    mart = current_mart(spark, source)
    exact = (mart.fact_trade.join(mart.dim_country.select(F.col("country_sk").alias("origin_sk"),
                                                          "country"), "origin_sk")
             .groupBy("country", "trade_type").agg(F.countDistinct("product_sk").alias("n")))
    want = {(r.country, r.trade_type): r.n for r in exact.collect()}
    got = {(r.country, r.trade_type): r.distinct_products
           for r in jobs.approx_distinct_products_by_origin(spark, source).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert got[key] >= 1
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_error(spark, size):
    source = data_dir(size)
    mart = current_mart(spark, source)
    amounts = {}
    for r in mart.fact_trade.select("trade_type", "amount").collect():
        amounts.setdefault(r.trade_type, []).append(r.amount)
    rows = jobs.approx_amount_quantiles(spark, source).collect()
    assert {r.trade_type for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.trade_type])
        n = len(values)
        assert r.trade_count == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Positions the value holds in the ascending list (1-based, ties counted).
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(q * n)
            gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert gap <= 0.01 * n, (r.trade_type, q, v, first, last, target)
