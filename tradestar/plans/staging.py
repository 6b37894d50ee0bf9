"""Cleaned trades, stored once per input and reused by the source-table queries.

Removing re-ingested repeats and conflicting ids needs a shuffle of every trade by id.
Rather than repeat it in every query, the cleaned trades are stored as a versioned set
(published whole, like the mart) under the input's folder, and rebuilt only when the
trades or the format of the stored set change.  The table is partitioned by ``type_id``:
queries that keep one trade type by joining to the type table get its partitions pruned
at run time (dynamic partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import dedupe_trades
from ..sources import storage
from ..sources.specs import SOURCE_SPECS, TRADE_COLUMNS
from ..sources.tables import read_source, source_path

#: Raise it when the cleaning gives another result.
FORMAT_VERSION = 1

_SESSION: dict[tuple[str, str], str] = {}


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    return storage.inputs_digest(spark, [source_path(source_dir, "trades")], FORMAT_VERSION)


def clean_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trades of ``source_dir`` without repeats and conflicting ids (stored)."""
    base = f"{storage.dataset_root(spark, source_dir)}/clean_trades"
    fingerprint = _fingerprint(spark, source_dir)
    path = _SESSION.get((base, fingerprint))
    if path is None:
        found = storage.latest_version(spark, base, fingerprint)
        if found is None:
            version = storage.new_version(base)
            storage.write_table(dedupe_trades(read_source(spark, source_dir, "trades")),
                                version + "/trades", ["type_id"])
            storage.commit_version(spark, version, fingerprint, {"source_dir": source_dir})
            path = version
        else:
            path = found[0]
        _SESSION[(base, fingerprint)] = path
    stored = storage.read_table(spark, path + "/trades", SOURCE_SPECS["trades"].schema)
    return stored.select(*TRADE_COLUMNS)
