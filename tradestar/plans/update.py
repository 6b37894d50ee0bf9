"""Bringing a stored mart up to date without building it anew.

The dimensions are small and written again: rows that stay keep their surrogate keys, new rows
get keys that were never given out.  The manifest holds the highest key of each table, so a
removed row's key is not used twice.  The fact stays where it is.  One join by trade id finds
the trades that came, changed or no longer count; the new version stores only the rows that
came and the keys of those that went, and lists the older versions whose files it shares.

The update shows only when its manifest is written, after all six tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fx
from ..operators.keys import surrogate_key
from ..sources import storage
from ..sources.specs import MART_SCHEMAS
from . import mart as _mart

#: Surrogate key and natural key of each table.
KEYS = {"dim_product": ("product_sk", "product_id"), "dim_transport": ("transport_sk", "transport_id"),
        "dim_country": ("country_sk", "country_id"), "dim_exchange_rate": ("rate_sk", "rate_id"),
        "dim_date": ("date_sk", "full_date"), "fact_trade": ("trade_sk", "trade_id")}


def keep_keys(rows: DataFrame, known: DataFrame, key: str, sk: str, highest: int, staging: str) -> DataFrame:
    """Add ``sk`` to rows with a unique ``key``: the key known already, or one above ``highest``."""
    found = rows.join(known.select(key, sk), key, "left")
    new = surrogate_key(found.filter(F.col(sk).isNull()).drop(sk), key, sk, staging)
    return found.filter(F.col(sk).isNotNull()).unionByName(new.withColumn(sk, F.col(sk) + highest))


def highest_keys(spark: SparkSession, mart) -> dict[str, int]:
    """The highest surrogate key that each table ever gave out."""
    noted = storage.manifest(spark, mart.path).get("highest_keys", {})
    return {name: max(noted.get(name, 0), mart.table(name).agg(F.max(sk)).first()[0] or 0) for name, (sk, _) in KEYS.items()}


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(trade_id, removed, added): for each trade that differs, its old key and its new row, either may be NULL.

    Every other trade is in both facts with the same values.
    """
    values = [c for c in new.columns if c not in ("trade_id", _mart.FACT_PARTITION)]
    was = old.select("trade_id", "trade_sk", F.struct(*values).alias("was"))
    now = new.select("trade_id", F.struct(*new.columns).alias("added"))
    same = F.col("was").isNotNull() & F.col("added").isNotNull() & F.struct(*[F.col("added")[c].alias(c) for c in values]).eqNullSafe(F.col("was"))
    differs = was.join(now, "trade_id", "full").filter(~same)
    return differs.select("trade_id", F.col("trade_sk").alias("removed"), "added")


def update_mart(spark: SparkSession, src: dict[str, DataFrame], base: str, fingerprint: str = "", payload: dict | None = None, clean=None):
    """Publish a new version of the mart under ``base`` that equals one built from ``src``, but for its keys.

    Returns the ``Mart``.  If nothing changed, no version is published and the stored mart is
    returned.  ``clean`` may return the cleaned trades, if they are stored already.
    """
    found = storage.latest_version(spark, base)
    if found is None:
        return _mart.store_mart(spark, src, base, fingerprint, payload, clean)
    old = _mart.open_mart(spark, found[0])
    highest = highest_keys(spark, old)
    version = storage.new_version(base)
    work = version + "/_work"

    quotes = fx.fx_quotes_from_json(src["fx_responses"])
    storage.write_table(quotes, version + "/fx_quotes")
    rates = _mart.exchange_rate_candidates(src, spark.read.parquet(version + "/fx_quotes"))
    rows = {"dim_product": lambda: _mart.product_rows(src["products"], src["categories"]),
            "dim_transport": lambda: _mart.transport_rows(src["transports"]),
            "dim_country": lambda: _mart.country_rows(src["countries"], src["blocs"]),
            "dim_exchange_rate": lambda: _mart.rate_rows(rates),
            "dim_date": lambda: _mart.date_rows(dims["dim_exchange_rate"])}
    dims: dict[str, DataFrame] = {}
    for name, made in rows.items():
        sk, key = KEYS[name]
        keyed = keep_keys(made(), old.table(name), key, sk, highest[name], f"{work}/{sk}")
        storage.write_table(keyed.select(*MART_SCHEMAS[name].fieldNames()), f"{version}/{name}")
        dims[name] = storage.read_table(spark, f"{version}/{name}", MART_SCHEMAS[name])

    trades = _mart.in_every_dimension(_mart.trade_rows(src, dims, clean() if clean else None))
    storage.write_table(fact_changes(old.fact_trade, trades), work + "/changes")
    changes = spark.read.parquet(work + "/changes")
    removed = changes.filter(F.col("removed").isNotNull()).select(F.col("removed").alias("trade_sk"))
    added = changes.filter(F.col("added").isNotNull()).select("added.*")
    some_removed, some_added = not removed.isEmpty(), not added.isEmpty()
    same = not (some_removed or some_added) and all(
        dims[n].exceptAll(old.table(n)).isEmpty() and old.table(n).exceptAll(dims[n]).isEmpty() for n in _mart.DIMENSIONS)
    if same:
        storage.delete_own(spark, version)
        return old

    parts = _mart.part_names(spark, old.path, base)
    own = version.rsplit("/", 1)[1]
    if some_removed:
        storage.write_table(removed, version + "/removed_trades")
        parts["removed"].append(own)
    if some_added:
        keyed = surrogate_key(added, "trade_id", "trade_sk", work + "/trade_sk").withColumn("trade_sk", F.col("trade_sk") + highest["fact_trade"])
        storage.write_table(keyed.select(*MART_SCHEMAS["fact_trade"].fieldNames(), _mart.FACT_PARTITION), version + "/fact_trade", [_mart.FACT_PARTITION])
        parts["stored"].append(own)
    given = {name: max(highest[name], dims[name].agg(F.max(KEYS[name][0])).first()[0] or 0) for name in _mart.DIMENSIONS}
    given["fact_trade"] = highest["fact_trade"] + (added.count() if some_added else 0)
    storage.commit_version(spark, version, fingerprint, {"fact_parts": parts, "highest_keys": given, **(payload or {})})
    storage.delete_own(spark, work)
    return _mart.open_mart(spark, version)


def with_source_ids(mart) -> DataFrame:
    """The fact with its surrogate keys turned back into the ids and dates of the source tables."""
    country = mart.dim_country.select("country_sk", "country_id")
    return (mart.fact_trade
            .join(mart.dim_transport.select("transport_sk", "transport_id"), "transport_sk")
            .join(country.toDF("origin_sk", "origin_id"), "origin_sk")
            .join(country.toDF("destination_sk", "destination_id"), "destination_sk")
            .join(mart.dim_product.select("product_sk", "product_id"), "product_sk")
            .join(mart.dim_date.select("date_sk", "full_date"), "date_sk")
            .join(mart.dim_exchange_rate.select("rate_sk", "rate_id", "rate"), "rate_sk")
            .select("trade_id", "transport_id", "origin_id", "destination_id", "product_id", "rate_id", "full_date", "rate",
                    "amount", "quantity", "trade_type"))
