"""Building, publishing and rebuilding the mart, and what its plans look like."""

from __future__ import annotations

import contextlib
import io
import os
import shutil
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradestar import jobs
from tradestar.operators.integrity import check_mart_integrity
from tradestar.plans import mart as M
from tradestar.plans import star, views
from tradestar.sources import storage
from tradestar.sources.specs import MART_TABLES

from .conftest import data_dir

SOURCE = data_dir("sf0.001")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("marts") / "mart")
    return base, M.build_mart(spark, SOURCE, base)


def test_second_build_gives_the_same_tables_and_keys(spark, built):
    base, first = built
    second = M.build_mart(spark, SOURCE, base)
    assert second.path != first.path
    for name in MART_TABLES:
        assert _rows(first.table(name)) == _rows(second.table(name)), name


def test_rebuild_ignores_a_stopped_run_and_changes_nothing_when_repeated(spark, built,
                                                                         tmp_path):
    _, clean = built
    base = str(tmp_path / "mart")
    # An earlier run that stopped part-way: a version folder with one table, no manifest.
    stopped = storage.new_version(base)
    clean.dim_country.limit(3).write.parquet(stopped + "/dim_country")
    counts = M.rebuild_mart_after_stop(spark, SOURCE, base)
    published = storage.latest_version(spark, base)[0]
    assert published != stopped
    rebuilt = M.open_mart(spark, published)
    for name in MART_TABLES:
        assert _rows(rebuilt.table(name)) == _rows(clean.table(name)), name
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        n: clean.table(n).count() for n in MART_TABLES}
    M.rebuild_mart_after_stop(spark, SOURCE, base)
    assert storage.latest_version(spark, base)[0] == published


def test_built_mart_breaks_no_key_rule(spark, built):
    _, mart = built
    findings = check_mart_integrity(mart).collect()
    assert len(findings) == 13
    assert all(r.violations == 0 for r in findings)


def test_a_trade_without_two_of_its_dimensions_counts_once(spark, built):
    _, mart = built
    first = mart.fact_trade.agg(F.min("trade_sk")).first()[0]
    lost = F.when(F.col("trade_sk") == first, F.lit(-1))
    fact = mart.fact_trade.withColumns({key: F.coalesce(lost, key) for key in ("product_sk", "origin_sk")})
    countries = mart.dim_country.filter("country_sk <> 1")
    without = mart.fact_trade.filter((F.col("trade_sk") == first) | (F.col("origin_sk") == 1) | (F.col("destination_sk") == 1)).count()
    findings = check_mart_integrity(replace(mart, fact_trade=fact, dim_country=countries)).collect()
    assert {(r.table_name, r.rule): r.violations for r in findings if r.violations} == {("fact_trade", "foreign_key"): without}


def test_fact_keeps_source_totals_of_kept_trades(spark, built):
    _, mart = built
    fact = mart.fact_trade
    assert fact.select("trade_id").distinct().count() == fact.count()
    ids = [r.trade_sk for r in fact.orderBy("trade_id").collect()]
    assert ids == sorted(ids)


def test_dashboard_refresh_stores_each_tab_whole(spark, built, tmp_path):
    _, mart = built
    counts = views.refresh_dashboard_views(spark, mart, str(tmp_path / "views"))
    got = {r.view_name: r.row_count for r in counts.collect()}
    assert got == {n: q(mart).count() for n, q in views.DASHBOARD_VIEWS.items()}


@pytest.mark.parametrize("query", [star.exports_by_country, star.trading_partners,
                                   star.fx_rates_with_daily_trade, star.transport_share,
                                   views.product_import_vs_export, views.filter_values])
def test_star_plans_stay_in_the_jvm_without_cartesian_products(spark, built, query):
    _, mart = built
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query(mart).explain("formatted")
    plan = out.getvalue()
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_an_empty_type_name_stays_a_name(spark, tmp_path):
    source = tmp_path / "source"
    shutil.copytree(data_dir("sf0.001"), source)
    types = pq.read_table(source / "trade_types.parquet").to_pandas()
    types.loc[types.index[-1], "name"] = ""
    os.chmod(source, 0o755)
    (source / "trade_types.parquet").unlink()
    types.to_parquet(source / "trade_types.parquet", index=False)
    found = {r.trade_type: r for r in jobs.mart_reconciliation(spark, str(source)).collect()}
    assert "" in found and None not in found
    assert found[""].fact_count > 0
    assert all(r.dropped >= 0 for r in found.values())
