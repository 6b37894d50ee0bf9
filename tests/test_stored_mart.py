"""Deleting from a stored mart, and daily summaries that follow it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradestar.operators.integrity import DeleteRefused
from tradestar.plans import deletion, summaries, update
from tradestar.plans import mart as M
from tradestar.sources import storage
from tradestar.sources.specs import MART_TABLES
from tradestar.sources.tables import load_sources

from .conftest import data_dir


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def _reports(spark, mart, base):
    """Year-to-date rows from the stored summaries and from new ones of the same mart."""
    kept = summaries.year_to_date_trade(mart, summaries.daily_summaries(spark, mart, base))
    new = summaries.year_to_date_trade(mart, summaries.daily_summaries(spark, mart, storage.new_version(base + "-new")))
    return ({tuple(r) for r in df.collect()} for df in (kept, new))


def test_summaries_follow_an_updated_and_cut_mart(spark, tmp_path):
    today = load_sources(spark, data_dir("sf0.001"))
    base, daily = str(tmp_path / "mart"), str(tmp_path / "daily")
    rates = today["exchange_rates"].filter("rate_date < '2022-06-01'")
    early = today["trades"].join(rates.select(F.col("id").alias("rate_id")), "rate_id", "left_semi").select(today["trades"].columns)
    old = M.store_mart(spark, {**today, "exchange_rates": rates, "trades": early}, base)
    kept, new = _reports(spark, old, daily)
    assert kept == new

    # A load that only brings trades adds the summary of those.
    full = update.update_mart(spark, today, base)
    kept, new = _reports(spark, full, daily)
    assert kept == new
    loads = storage.latest_version(spark, daily)[1]["loads"]
    added = spark.read.parquet(f"{loads[-1]}/summary").agg(F.sum("trades")).first()[0]
    assert len(loads) == 2 and added < full.fact_trade.count()

    # Days that lose trades are summarised again.
    cut = deletion.delete_from_mart(spark, full, today, "blocs", _ids(spark, 7))
    kept, new = _reports(spark, cut, daily)
    assert kept == new and len(storage.latest_version(spark, daily)[1]["loads"]) == 3


def test_delete_keeps_all_other_rows_as_they_are(spark, tmp_path):
    src = load_sources(spark, data_dir("sf0.001"))
    base = str(tmp_path / "mart")
    mart = M.store_mart(spark, src, base)
    left = deletion.delete_from_mart(spark, mart, src, "blocs", _ids(spark, 7))
    assert storage.latest_version(spark, base)[0] == left.path and not os.path.exists(left.path + "/fact_trade")
    gone = {r.id for r in src["countries"].filter("bloc_id = 7").collect()}
    keys = {r.country_sk for r in mart.dim_country.collect() if r.country_id in gone}
    for name in MART_TABLES:
        before, after = ({tuple(r): r for r in m.table(name).collect()} for m in (mart, left))
        lost = [before[r] for r in before.keys() - after.keys()]
        assert not after.keys() - before.keys()
        if name == "fact_trade":
            assert lost and all({r.origin_sk, r.destination_sk} & keys for r in lost)
            assert not any({r.origin_sk, r.destination_sk} & keys for r in after.values())
        else:
            assert {r.country_sk for r in lost} == keys if name == "dim_country" else not lost

    assert deletion.delete_from_mart(spark, left, src, "blocs", _ids(spark, 7)).path == left.path
    used = src["products"].join(src["categories"].select(F.col("id").alias("category_id")), "category_id").first().category_id
    with pytest.raises(DeleteRefused):
        deletion.delete_from_mart(spark, left, src, "categories", _ids(spark, used))
    trade = left.fact_trade.first().trade_id
    without = deletion.delete_from_mart(spark, left, src, "trades", _ids(spark, trade))
    assert left.fact_trade.count() - 1 == without.fact_trade.count() == without.fact_trade.filter(F.col("trade_id") != trade).count()
