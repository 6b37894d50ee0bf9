"""A mart brought up to date equals one newly built, keeps its keys and shares its fact files."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tradestar.operators import fx
from tradestar.plans import mart as M
from tradestar.plans import update
from tradestar.sources import storage
from tradestar.sources.specs import SOURCE_SPECS
from tradestar.sources.tables import load_sources

from .conftest import data_dir


def _before(sources, day, products):
    """The rows of the sources as they may have been on a day: fewer rates, responses, products and trades."""
    cut = F.lit(day)
    trades = sources["trades"].join(sources["exchange_rates"].filter(F.col("rate_date") < cut).select(F.col("id").alias("rate_id")), "rate_id", "left_semi")
    # Of ids with differing rows, only the smaller amount has arrived: these trades are in the mart for now.
    first = trades.groupBy("id").agg(F.min("amount").alias("amount"))
    return {**sources, "exchange_rates": sources["exchange_rates"].filter(F.col("rate_date") < cut),
            "fx_responses": sources["fx_responses"].filter(F.col("fetched_at") < cut.cast("timestamp_ntz")),
            "products": sources["products"].filter(F.col("id") % products != 0),
            "trades": trades.join(first, ["id", "amount"], "left_semi").select(*sources["trades"].columns)}


def _keys(mart, name):
    sk, key = update.KEYS[name]
    return dict(mart.table(name).select(key, sk).collect())


def test_updates_equal_a_new_build(spark, tmp_path):
    today = load_sources(spark, data_dir("sf0.001"))
    base = str(tmp_path / "mart")
    old = M.store_mart(spark, _before(today, "2020-06-01", 3), base)
    between = update.update_mart(spark, _before(today, "2022-06-01", 15), base)
    new = update.update_mart(spark, today, base)
    fresh = M.store_mart(spark, today, str(tmp_path / "fresh"))

    def rows(mart):
        return Counter(map(tuple, update.with_source_ids(mart).collect()))

    assert rows(new) == rows(fresh)
    assert old.fact_trade.join(new.fact_trade, "trade_id", "left_anti").count() > 0  # conflicting ids went
    for name in update.KEYS:
        keys, earlier = _keys(new, name), [_keys(old, name), _keys(between, name)]
        assert len(set(keys.values())) == new.table(name).count()
        for known in earlier:
            assert all(keys[k] == sk for k, sk in known.items() if k in keys), name
        gone = {sk for known in earlier for k, sk in known.items() if k not in keys}
        assert not gone & set(keys.values()), "a removed row's key was given out again"
    assert len(M.fact_parts(spark, new.path)["stored"]) == 3

    # Nothing new: the same version stays.  A stopped update is never seen.
    assert update.update_mart(spark, today, base).path == new.path
    os.makedirs(storage.new_version(base) + "/dim_country")
    assert storage.latest_version(spark, base)[0] == new.path


def test_latest_response_wins_across_a_clock_change(spark):
    # Made-up responses on the night when New York's clocks skip from 2:00 to 3:00.
    rows = spark.sql("""SELECT DATE'2021-03-12' AS quote_date, 'USD' AS from_code, TIMESTAMP_NTZ'2021-03-14 02:30:00' AS fetched_at, '{"rates":{"BRL":5}}' AS body
                        UNION ALL SELECT DATE'2021-03-12', 'USD', TIMESTAMP_NTZ'2021-03-14 03:10:00', '{"rates":{"BRL":4}}'""")
    assert rows.schema.fieldNames() == SOURCE_SPECS["fx_responses"].schema.fieldNames()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [float(r.rate) for r in fx.fx_quotes_from_json(rows).collect()] == [4.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
