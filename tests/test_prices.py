"""Unusual unit prices: the same trades whether a group fits one task or not, and few moves of the trades."""

from __future__ import annotations

from collections import Counter

from tradestar import jobs
from tradestar.operators.keys import surrogate_key
from tradestar.plans import mart, prices

from .conftest import data_dir
from .test_trade_shuffles import _plan


def test_large_groups_are_judged_like_small_ones(spark, tmp_path):
    star = mart.current_mart(spark, data_dir("sf0.01"))
    found = [Counter((r.trade_id, round(r.usual_price, 9), round(r.score, 6)) for r in
                     prices.unusual_unit_prices(star, str(tmp_path / str(most)), task_trades=most).collect()) for most in (0, 30, 10**6)]
    assert found[0] == found[1] == found[2] and found[0]


def test_prices_are_compared_where_their_product_is(spark):
    plan = _plan(jobs.unusual_unit_prices(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(") == 1


def test_numbered_rows_stay_where_they_are(spark, tmp_path):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(surrogate_key(spark.range(1000), "id", "sk", str(tmp_path / "sorted")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
