"""How much of the trade data arrives late, judged by the order of the trade ids.

A trade's delay depends on all trades with smaller ids.  The running maximum of their dates is
made in ranges of ids: each range keeps its own, and starts with the maximum of the ranges
before it, of which there is one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent_half_up, rounded_quotient
from ..sources import storage


def delays(trades: DataFrame, exchange_rates: DataFrame, staging: str) -> DataFrame:
    """(id, rate_date, days_late) per trade with a known rate; days_late is NULL or below 1 for trades in time.

    ``trades`` has unique ids.  ``staging`` is a new folder for the trades in ranges of ids.
    """
    spark = trades.sparkSession
    dated = trades.select("id", "rate_id").join(exchange_rates.select(F.col("id").alias("rate_id"), "rate_date"), "rate_id").select("id", "rate_date")
    storage.write_table(dated.repartitionByRange("id").withColumn("range", F.spark_partition_id()), staging)
    ranged = spark.read.parquet(staging)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    latest = ranged.groupBy("range").agg(F.max("rate_date").alias("latest")).select("range", F.max("latest").over(before).alias("carried"))
    within = Window.partitionBy("range").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.greatest(F.max("rate_date").over(within), "carried")  # greatest skips NULL
    return ranged.join(latest, "range").select("id", "rate_date", F.datediff(earlier, "rate_date").alias("days_late"))


def late_trade_share(trades: DataFrame, exchange_rates: DataFrame, staging: str) -> DataFrame:
    """Trades, late trades and their delay per year of the trade's date."""
    late = F.when(F.col("days_late") > 0, F.col("days_late"))
    years = delays(trades, exchange_rates, staging).groupBy(F.year("rate_date").alias("year")).agg(
        F.count("*").alias("trade_count"), F.count(late).alias("late_count"), F.sum(late).alias("days"), F.max(late).alias("max_days_late"))
    mean = rounded_quotient(F.col("days") * 100, F.nullif("late_count", F.lit(0))) / 100
    return years.select("year", "trade_count", "late_count", percent_half_up(F.col("late_count"), F.col("trade_count")).alias("pct"),
                        mean.cast("decimal(10,2)").alias("avg_days_late"), "max_days_late")
