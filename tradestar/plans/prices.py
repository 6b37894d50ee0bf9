"""What trades cost per unit: price changes over the years, and trades far from the usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.medians import by_group_size, group_medians, with_group
from .star import TOTAL

#: Groups with fewer trades are not judged, nor those whose prices hardly differ.
LEAST_TRADES, LEAST_SPREAD = 20, 1e-9
#: Trades of one product and type that a single task compares.
TASK_TRADES = 500_000


def trade_price_index(mart) -> DataFrame:
    """Price and volume change of the yearly trade value per category and trade type, with a chained price index.

    Products count if they were traded in the year and in the one before.  The price change is
    the Fisher index: the mean of the changes weighted by old and by new quantities.
    """
    yearly = (mart.fact_trade.join(mart.dim_date.select("date_sk", "year"), "date_sk").groupBy("product_sk", "trade_type", "year")
              .agg(F.sum("amount").cast(TOTAL).alias("v"), F.sum("quantity").alias("q")))
    before = Window.partitionBy("product_sk", "trade_type").orderBy("year")  # one row a year
    follows = F.lag("year").over(before) == F.col("year") - 1
    both = yearly.withColumns({"v0": F.when(follows, F.lag("v").over(before)), "q0": F.when(follows, F.lag("q").over(before))})
    matched = (F.col("v") > 0) & (F.col("q") > 0) & (F.col("v0") > 0) & (F.col("q0") > 0)

    def total(value):
        return F.sum(F.when(matched, value))

    v, q, v0, q0 = (F.col(c).cast("double") for c in ("v", "q", "v0", "q0"))
    sums = (both.join(mart.dim_product.select("product_sk", "category"), "product_sk").groupBy("category", "trade_type", "year")
            .agg(F.sum("v").cast(TOTAL).alias("total_amount"), F.count_if(matched).alias("matched_products"),
                 total(F.try_divide(v * q0, q)).alias("new_at_old"), total(F.try_divide(v0 * q, q0)).alias("old_at_new"),
                 total(F.col("v")).cast("double").alias("new"), total(F.col("v0")).cast("double").alias("old")))
    price = F.sqrt(F.col("new_at_old") / F.col("old") * (F.col("new") / F.col("old_at_new")))
    years = Window.partitionBy("category", "trade_type").orderBy("year")
    return sums.withColumn("price_change", price).select(
        "category", "trade_type", "year", "total_amount", "matched_products", "price_change",
        (F.col("new") / F.col("old") / F.col("price_change")).alias("volume_change"),
        (F.product(F.coalesce("price_change", F.lit(1.0))).over(years) * 100).alias("price_index"))


def _distances(priced: DataFrame, group: list[str]) -> DataFrame:
    """Prices with ``m``, the median of their group, ``away``, the distance from it, and ``d``, the median distance.

    The trades of a group meet in one task, once.
    """
    together = Window.partitionBy(*group)
    usual = priced.withColumns({"n": F.count(F.lit(1)).over(together), "m": F.median("x").over(together)}).filter(F.col("n") >= LEAST_TRADES).drop("n")
    away = usual.withColumn("away", F.abs(F.col("x") - F.col("m")))
    return away.withColumn("d", F.median("away").over(together)).filter(F.col("d") >= LEAST_SPREAD)


def _distances_in_large_groups(priced: DataFrame, group: list[str], staging: str) -> DataFrame:
    """The same columns as ``_distances`` for groups that are too large for one task."""
    usual = group_medians(priced, group, "x", "trade_sk", staging + "/prices").filter(F.col("n") >= LEAST_TRADES).select(*group, F.col("median").alias("m"))
    away = with_group(priced, usual, group).withColumn("away", F.abs(F.col("x") - F.col("m")))
    spread = group_medians(away, group, "away", "trade_sk", staging + "/deviations").filter(F.col("median") >= LEAST_SPREAD).select(*group, F.col("median").alias("d"))
    return with_group(away, spread, group)


def unusual_unit_prices(mart, staging: str, limit: float = 5.0, task_trades: int = TASK_TRADES) -> DataFrame:
    """Trades whose unit price lies over ``limit`` median deviations from the median of their product and type.

    Prices are compared by their logarithms, so half and double the price are equally far.
    ``staging`` is a new folder for the list of products with more than ``task_trades`` trades
    of a type, and for their sorted prices.
    """
    group = ["product_sk", "trade_type"]
    unit = F.col("amount").cast("double") / F.col("quantity")
    priced = mart.fact_trade.filter("amount > 0 AND quantity > 0").select("trade_sk", "trade_id", *group, "amount", "quantity", F.log(unit).alias("x"))

    small, large = by_group_size(priced, group, task_trades, staging + "/large_groups")
    compared = _distances(small.drop("trade_sk"), group)
    if large is not None:
        compared = compared.unionByName(_distances_in_large_groups(large, group, staging).drop("trade_sk"))
    judged = compared.filter(F.col("away") / F.col("d") > limit)
    return judged.join(mart.dim_product.select("product_sk", "product_id"), "product_sk").select(
        "trade_id", "product_id", "trade_type", "amount", "quantity", unit.alias("unit_price"), F.exp("m").alias("usual_price"),
        ((F.col("x") - F.col("m")) / F.col("d")).alias("score"))
