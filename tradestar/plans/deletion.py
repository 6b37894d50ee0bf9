"""Deleting source rows, and all that depends on them, from a stored mart.

The fact stays where it is.  A new version holds the dimensions that are left and the keys of
the trades that went, and lists the versions whose fact files it shares.  It shows only when its
manifest is written, so readers see all of the delete or none of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import any_true
from ..operators.integrity import cascade_delete
from ..sources import storage
from ..sources.specs import FACT_DIMENSION_KEYS
from . import mart as _mart
from .update import KEYS, highest_keys

#: The dimension that holds the rows of a source table.
DIMENSION_OF = {"products": "dim_product", "transports": "dim_transport", "countries": "dim_country", "exchange_rates": "dim_exchange_rate"}


def _dependent_trades(mart, gone: dict[str, DataFrame]) -> DataFrame:
    """The keys of trades that point to a dimension row in ``gone``, found in one scan of the fact."""
    fact, hits = mart.fact_trade, []
    for column, dimension in FACT_DIMENSION_KEYS:
        if dimension in gone:
            hits.append(f"{column}_gone")
            fact = fact.join(gone[dimension].select(F.col(KEYS[dimension][0]).alias(column), F.lit(True).alias(hits[-1])), column, "left")
    return fact.filter(any_true([F.col(hit).isNotNull() for hit in hits])).select("trade_sk")


def delete_from_mart(spark: SparkSession, mart, src: dict[str, DataFrame], table: str, ids: DataFrame, base: str | None = None):
    """Publish the mart without some rows of a source table and without all that depends on them.

    ``src`` holds the source tables before the delete; their foreign keys tell what depends on
    what.  Rows that stay keep their surrogate keys, and members that no trade uses any longer
    stay too.  The new version goes under ``base``, by default beside the mart's own.  If the
    mart holds nothing to delete, it is returned as it is.  Raises ``DeleteRefused``, and
    changes nothing, where a key that doesn't cascade still needs a row.
    """
    removed, _ = cascade_delete(src, table, ids)

    def removed_from(name: str) -> DataFrame:
        return removed.filter(F.col("table_name") == name).select("id")

    gone = {}
    for name, dimension in DIMENSION_OF.items():
        key = KEYS[dimension][1]
        rows = mart.table(dimension).join(removed_from(name).withColumnRenamed("id", key), key, "left_semi")
        if not rows.isEmpty():
            gone[dimension] = rows
    trades = [_dependent_trades(mart, gone)] if gone else []
    if table in ("trades", "trade_types"):  # neither has a dimension
        trades.append(mart.fact_trade.join(removed_from("trades").withColumnRenamed("id", "trade_id"), "trade_id", "left_semi").select("trade_sk"))

    base = (base or mart.path.rsplit("/", 1)[0]).rstrip("/")
    version = storage.new_version(base)
    parts = _mart.part_names(spark, mart.path, base)
    some = False
    if trades:
        storage.write_table(reduce(DataFrame.union, trades), version + "/removed_trades")
        some = not spark.read.schema("trade_sk bigint").parquet(version + "/removed_trades").isEmpty()
    if not gone and not some:
        storage.delete_own(spark, version)
        return mart
    if some:
        parts["removed"].append(version.rsplit("/", 1)[1])
    for name in _mart.DIMENSIONS:
        left = mart.table(name)
        if name in gone:
            left = left.join(gone[name].select(KEYS[name][0]), KEYS[name][0], "left_anti")
        storage.write_table(left, f"{version}/{name}")
    storage.write_table(spark.read.parquet(mart.path + "/fx_quotes"), version + "/fx_quotes")
    storage.commit_version(spark, version, "", {"fact_parts": parts, "highest_keys": highest_keys(spark, mart)})
    return _mart.open_mart(spark, version)
