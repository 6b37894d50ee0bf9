"""Trades are too many to travel more often than needed."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.operators import cleaning
from tradestar.operators.keys import lookup
from tradestar.plans import mart
from tradestar.sources.specs import MART_SCHEMAS
from tradestar.sources.tables import load_sources, read_source

from .conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_moves_the_trades_once(spark):
    trades = read_source(spark, data_dir("sf0.001"), "trades")
    for clean in (cleaning.distinct_trades, cleaning.dedupe_trades, cleaning.conflicting_trades):
        plan = _plan(clean(trades))
        assert plan.count("Exchange hashpartitioning(id") == plan.count("Exchange") == 1
        assert plan.count("FileScan") == 1


def test_stored_trades_are_returned_without_cleaning_them_again(spark):
    plan = _plan(jobs.dedupe_trades(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "conflict" in plan


def test_judging_trades_moves_them_once_if_the_parents_are_small(spark):
    source = load_sources(spark, data_dir("sf0.001"))
    assert _plan(cleaning.quarantine_bad_trades(source["trades"], source)).count("Exchange hashpartitioning(id#") <= 1 + len(cleaning.TRADE_REFERENCES)
    assert _plan(cleaning.quarantine_bad_trades(source["trades"], source)).count("trades.parquet") == 1


@contextlib.contextmanager
def _no_table_is_small(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_judging_trades_moves_them_once_if_the_parents_are_larger(spark):
    source = load_sources(spark, data_dir("sf0.001"))
    with _no_table_is_small(spark):
        plan = _plan(cleaning.quarantine_bad_trades(source["trades"], source))
    assert "SortMergeJoin" not in plan and "_id#" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_trades_stay_where_they_are_for_products_and_rates(spark):
    source = load_sources(spark, data_dir("sf0.001"))
    tables = {name: spark.createDataFrame([], schema) for name, schema in MART_SCHEMAS.items()}
    with _no_table_is_small(spark):
        plan = _plan(mart.trade_rows(source, tables, source["trades"]))
    assert "Exchange hashpartitioning(product_id#" not in plan
    assert plan.count("Exchange hashpartitioning(rate_id#") <= 2  # the rates themselves


def test_cleaning_and_numbering_the_trades_moves_them_once(spark, monkeypatch):
    source = load_sources(spark, data_dir("sf0.001"))
    tables = {name: spark.range(1).select(*[F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in schema]) for name, schema in MART_SCHEMAS.items()}
    monkeypatch.setattr(mart, "surrogate_key", lambda rows, key, name, staging: rows.orderBy(key).withColumn(name, F.lit(1)))
    moves = [line for line in _plan(mart.fact_trade(source, tables)).splitlines() if "Exchange" in line and ("(id#" in line or "(trade_id#" in line)]
    assert len(moves) == 1 and "rangepartitioning" in moves[0]


def test_a_very_large_lookup_is_left_to_spark(spark):
    table = spark.range(10)
    assert "ResolvedHint" in lookup(table, table, 10)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in lookup(table, table, 9)._jdf.queryExecution().analyzed().toString()


def test_trades_meet_the_rates_once(spark):
    source = load_sources(spark, data_dir("sf0.001"))
    tables = {name: spark.createDataFrame([], schema) for name, schema in MART_SCHEMAS.items()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(mart.trade_rows(source, tables, source["trades"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(rate_id#") <= 3
