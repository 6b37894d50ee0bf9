"""Side outputs the jobs store: rows set apart by loading, and conflicting trades."""

from __future__ import annotations

import os
from collections import Counter

from tradestar import jobs
from tradestar.sources import storage

from .conftest import data_dir
from .oracle_compare import as_multiset, duckdb_result

SOURCE = data_dir("sf0.001")


def _newest(spark, job: str) -> str:
    base = f"{storage.dataset_root(spark, SOURCE)}/{job}"
    local = base.replace("file:", "")
    return f"{base}/{max(n for n in os.listdir(local) if n.startswith('v'))}"


def test_typed_load_stores_nonconforming_rows_apart(spark):
    kept = jobs.typed_table_load(spark, SOURCE)
    apart = spark.read.parquet(_newest(spark, "typed_trades") + "/conforms=false")
    _, expected = duckdb_result(SOURCE, """
        SELECT * FROM trades
        WHERE NOT (type_id IS NOT NULL AND origin_id IS NOT NULL AND destination_id IS NOT NULL
                   AND product_id IS NOT NULL AND amount IS NOT NULL AND quantity IS NOT NULL
                   AND transport_id IS NOT NULL AND rate_id IS NOT NULL
                   AND abs(amount) < 10000000000000)""")
    assert as_multiset(tuple(r) for r in apart.collect()) == as_multiset(expected)
    total = spark.read.parquet(os.path.join(SOURCE, "trades.parquet")).count()
    assert kept.count() + apart.count() == total


def test_dedupe_stores_conflicting_ids_with_their_rows(spark):
    clean = jobs.dedupe_trades(spark, SOURCE)
    stored = spark.read.parquet(_newest(spark, "conflicting_trades"))
    _, expected = duckdb_result(SOURCE, """
        WITH d AS (SELECT DISTINCT * FROM trades)
        SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) > 1)""")
    assert as_multiset(tuple(r) for r in stored.collect()) == as_multiset(expected)
    ids = Counter(r.id for r in clean.collect())
    assert not set(ids) & {r.id for r in stored.collect()}


def test_quarantine_stores_both_sets(spark):
    rows = jobs.quarantine_bad_trades(spark, SOURCE)
    newest = _newest(spark, "trades_by_status")
    accepted = spark.read.parquet(newest + "/status=accepted").count()
    rejected = spark.read.parquet(newest + "/status=rejected").count()
    assert accepted + rejected == rows.count()
    assert rejected == rows.filter("status = 'rejected'").count()


def test_partitioned_tables_are_stored_whole_and_in_order(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    for folders in (3, 3 * storage.OPEN_FOLDERS):
        path = str(tmp_path / f"by{folders}")
        storage.write_table(spark.range(0, 3000, 1, 1).selectExpr("id", f"id % {folders} AS part"), path, ["part"])
        rows = [(r.id, r.part) for r in spark.read.parquet(path).collect()]
        assert sorted(rows) == [(i, i % folders) for i in range(3000)]
        assert spark.conf.get(setting) == before
