"""Streaming jobs end equal to their batch queries, whatever the batches and restarts."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradestar import jobs
from tradestar.sources.specs import SOURCE_SPECS
from tradestar.streaming.quotes import stream_fx_quotes

from .conftest import data_dir

STATIC = [n for n in SOURCE_SPECS if n != "trades"]


def _trade_rows(source: str):
    return pq.read_table(os.path.join(source, "trades.parquet")).to_pylist()


def _write(rows, path):
    schema = pq.read_schema(os.path.join(data_dir("sf0.001"), "trades.parquet"))
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)


@pytest.fixture(scope="module")
def stream_case(tmp_path_factory):
    """Static tables of the smallest size and its trades cut into four stream files.

    Made-up changes for the test: an id first arrives clean and later with a differing
    row (a conflict that must withdraw it), an exact repeat arrives two files later, and
    an id arrives with two differing rows in one file.
    """
    base = tmp_path_factory.mktemp("stream_case")
    static = base / "static"
    incoming = base / "incoming"
    whole = base / "whole"
    for d in (static, incoming, whole):
        d.mkdir()
    src = data_dir("sf0.001")
    for name in STATIC:
        shutil.copy(os.path.join(src, f"{name}.parquet"), static / f"{name}.parquet")
        shutil.copy(os.path.join(src, f"{name}.parquet"), whole / f"{name}.parquet")
    rows = _trade_rows(src)
    clean = [r for r in rows if all(v is not None for v in r.values())]
    victim, repeated, doubled = clean[10], clean[20], clean[30]
    changed = dict(victim, amount=victim["amount"] + Decimal("1.00"))
    doubled_b = dict(doubled, quantity=(doubled["quantity"] or 0) + 1)
    quarter = len(rows) // 4
    parts = [rows[:quarter], rows[quarter:2 * quarter], rows[2 * quarter:3 * quarter],
             rows[3 * quarter:]]
    parts[1].append(changed)
    parts[3].append(repeated)
    parts[2].append(doubled_b)
    for i, part in enumerate(parts):
        _write(part, incoming / f"trades-{i}.parquet")
    _write([r for part in parts for r in part], whole / "trades.parquet")
    return str(static), str(incoming), str(whole)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_quote_stream_equals_batch(spark, tmp_path):
    src = data_dir("sf0.001")
    table = pq.read_table(os.path.join(src, "fx_responses.parquet"))
    folder = tmp_path / "responses"
    folder.mkdir()
    n = table.num_rows
    # Later files hold earlier rows: backfills and corrections arrive out of order.
    for i, (lo, hi) in enumerate([(n // 2, n), (0, n // 3), (n // 3, n // 2)]):
        pq.write_table(table.slice(lo, hi - lo), folder / f"fx_responses-{i}.parquet")
    got = stream_fx_quotes(spark, src, stream_folder=str(folder),
                           file_glob="fx_responses-*.parquet", root=str(tmp_path / "fx"))
    expected = jobs.fx_quotes_from_json(spark, src)
    assert _rows(got) == _rows(expected)


def test_quote_stream_reads_a_table_of_part_files_and_notices_a_replaced_one(spark, tmp_path):
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "fx_responses.parquet"))
    table = tmp_path / "source" / "fx_responses.parquet"
    table.mkdir(parents=True)
    source = str(tmp_path / "source")
    pq.write_table(rows.slice(0, 500), table / "part-0.parquet")
    pq.write_table(rows.slice(500, 500), table / "part-1.parquet")
    assert _rows(stream_fx_quotes(spark, source)) == _rows(jobs.fx_quotes_from_json(spark, source))
    pq.write_table(rows.slice(1000, 700), table / "part-1.parquet")
    (table / ".part-1.parquet.crc").unlink(missing_ok=True)
    assert _rows(stream_fx_quotes(spark, source)) == _rows(jobs.fx_quotes_from_json(spark, source))
