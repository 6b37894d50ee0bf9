"""Stored daily summaries of the fact, and the reports that they answer.

A summary row holds the totals of one day, exporting country and trade type, and a sketch of the
products traded.  Totals and sketches can be merged, so a load that only brings trades adds the
summary of those and reads nothing else.  A sketch can't forget a product: days that lost a trade
are summarised again, and their new rows replace all older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage
from . import mart as _mart
from .star import TOTAL

#: Binary logarithm of the sketch's size; 14 gives a standard error of 0.8 %.
SKETCH_SIZE = 14
_COLUMNS = ["trade_sk", "date_sk", "origin_sk", "product_sk", "trade_type", "amount"]


def _by_day(fact: DataFrame, load: int) -> DataFrame:
    return fact.groupBy("date_sk", "origin_sk", "trade_type").agg(
        F.sum("amount").cast(TOTAL).alias("amount"), F.count("*").alias("trades"), F.hll_sketch_agg("product_sk", SKETCH_SIZE).alias("products"),
    ).withColumn("load", F.lit(load))


def _facts(spark: SparkSession, parts: list[str]) -> DataFrame:
    """The stored fact rows of some versions, removed ones included."""
    files = spark.read.option("recursiveFileLookup", "true")  # the folders of the trade types add nothing here
    return files.parquet(*[f"{part}/fact_trade" for part in parts]).select(_COLUMNS)


def daily_summaries(spark: SparkSession, mart, base: str) -> DataFrame:
    """The summaries of a mart's fact, stored under ``base`` and first extended by what is new.

    One row per day, exporting country, trade type and load: rows of several loads add up.
    """
    facts = _mart.fact_parts(spark, mart.path)
    found = storage.latest_version(spark, base)
    known = found[1] if found else None
    if known is None or not all(set(known[kind]) <= set(facts[kind]) for kind in facts):
        known = {"stored": [], "removed": [], "loads": []}  # nothing yet, or of another mart
    came, went = ([part for part in facts[kind] if part not in known[kind]] for kind in ("stored", "removed"))
    if came or went:
        version, load = storage.new_version(base), len(known["loads"])
        again, fact = spark.createDataFrame([], "date_sk bigint"), None
        if not load:
            fact = mart.fact_trade
        else:
            if went:
                keys = spark.read.schema("trade_sk bigint").parquet(*[f"{part}/removed_trades" for part in went])
                again = _facts(spark, facts["stored"]).join(keys, "trade_sk", "left_semi").select("date_sk").distinct()
            storage.write_table(again, version + "/_days")
            again = spark.read.schema("date_sk bigint").parquet(version + "/_days")
            if came:
                fact = _facts(spark, came).join(again, "date_sk", "left_anti")
            if went:
                whole = mart.fact_trade.join(again, "date_sk", "left_semi").select(_COLUMNS)
                fact = whole if fact is None else fact.unionByName(whole)
        storage.write_table(_by_day(fact, load), version + "/summary")
        storage.write_table(again.withColumn("since", F.lit(load)), version + "/replaced")
        known = {**facts, "loads": [*known["loads"], version]}
        storage.commit_version(spark, version, "", known)
    rows = spark.read.parquet(*[f"{load}/summary" for load in known["loads"]])
    replaced = spark.read.schema("date_sk bigint, since int").parquet(*[f"{load}/replaced" for load in known["loads"]])
    latest = replaced.groupBy("date_sk").agg(F.max("since").alias("since"))
    return rows.join(latest, "date_sk", "left").filter("since IS NULL OR load >= since").drop("since")


def year_to_date_trade(mart, daily: DataFrame) -> DataFrame:
    """Per year, exporting country and trade type: each month's value, and value, trades and products since January.

    A group has a row for every month from its first one to the last month of the year that
    has any trade.  The number of products is an estimate.
    """
    monthly = (daily.join(mart.dim_date.select("date_sk", "year", "month"), "date_sk")
               .join(mart.dim_country.select(F.col("country_sk").alias("origin_sk"), "country"), "origin_sk")
               .groupBy("year", F.col("month").alias("traded"), "country", "trade_type")
               .agg(F.sum("amount").alias("amount"), F.sum("trades").alias("trades"), F.hll_union_agg("products").alias("products")))
    last = monthly.groupBy("year").agg(F.max("traded").alias("last"))
    # A month counts for itself and for all later ones: at most twelve rows of each.
    counted = monthly.join(last, "year").withColumn("month", F.explode(F.sequence("traded", "last")))
    return counted.groupBy("year", "month", "country", "trade_type").agg(
        F.sum(F.when(F.col("month") == F.col("traded"), F.col("amount")).otherwise(0)).cast(TOTAL).alias("month_amount"),
        F.sum("amount").cast(TOTAL).alias("ytd_amount"), F.sum("trades").alias("ytd_count"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("ytd_products"))
