"""Analytical queries on the star schema.

Each query first aggregates the fact by the surrogate keys it needs (a combinable,
map-side aggregation, so a hot country or product costs one row per task), joins the
small aggregate to the dimensions, and only then groups by dimension attributes such as
names.  Dimension attributes are not unique (two country ids may share an upper-cased
name), hence the second grouping.  Amounts are summed exactly in decimals, in no
converted currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent_half_up

TOTAL = "decimal(25,2)"


def _sum_amount(col="amount"):
    return F.sum(col).cast(TOTAL)


def _country(mart, role: str, name: str, attr: str = "country") -> DataFrame:
    return mart.dim_country.select(F.col("country_sk").alias(role), F.col(attr).alias(name))


def exports_by_country(mart, trade_type: str = "EXPORT") -> DataFrame:
    """(country, total_amount): value per origin country name for one trade type."""
    by_key = (mart.fact_trade.filter(F.col("trade_type") == trade_type)
              .groupBy("origin_sk").agg(F.sum("amount").alias("_amt")))
    named = by_key.join(_country(mart, "origin_sk", "country"), "origin_sk")
    return named.groupBy("country").agg(_sum_amount("_amt").alias("total_amount"))


def volume_by_product(mart, trade_type: str) -> DataFrame:
    """(product, volume): quantity per product name for one trade type."""
    by_key = (mart.fact_trade.filter(F.col("trade_type") == trade_type)
              .groupBy("product_sk").agg(F.sum("quantity").alias("_q")))
    named = by_key.join(mart.dim_product.select("product_sk", "product"), "product_sk")
    return named.groupBy("product").agg(F.sum("_q").cast("bigint").alias("volume"))


def export_volume_by_product(mart) -> DataFrame:
    """(product, volume): exported quantity per product name."""
    return volume_by_product(mart, "EXPORT")


def import_volume_by_product(mart) -> DataFrame:
    """(product, volume): imported quantity per product name."""
    return volume_by_product(mart, "IMPORT")


def bloc_trade_over_time(mart) -> DataFrame:
    """Value per origin bloc, destination bloc, day and trade type."""
    by_key = mart.fact_trade.groupBy("origin_sk", "destination_sk", "date_sk",
                                     "trade_type").agg(F.sum("amount").alias("_amt"))
    named = (by_key.join(_country(mart, "origin_sk", "origin_bloc", "bloc"), "origin_sk")
             .join(_country(mart, "destination_sk", "destination_bloc", "bloc"),
                   "destination_sk")
             .join(mart.dim_date.select("date_sk", "year", "month", "day"), "date_sk"))
    return named.groupBy("origin_bloc", "destination_bloc", "year", "month", "day",
                         "trade_type").agg(_sum_amount("_amt").alias("total_amount"))


def trading_partners(mart) -> DataFrame:
    """(country, partner, total_amount, trade_type) per directed pair of country names."""
    by_key = mart.fact_trade.groupBy("origin_sk", "destination_sk", "trade_type").agg(
        F.sum("amount").alias("_amt"))
    named = (by_key.join(_country(mart, "origin_sk", "country"), "origin_sk")
             .join(_country(mart, "destination_sk", "partner"), "destination_sk"))
    return (named.groupBy("country", "partner", "trade_type")
            .agg(_sum_amount("_amt").alias("total_amount"))
            .select("country", "partner", "total_amount", "trade_type"))


def fx_rates_with_daily_trade(mart) -> DataFrame:
    """Each traded pair and rate per day and type, with the day's total over all pairs.

    The day total ignores the currency pair: it repeats across the day's pairs and must
    not be added up.  It is a window over the per-rate aggregate, which holds one row per
    (rate, day, type), not per trade.
    """
    by_key = mart.fact_trade.groupBy("rate_sk", "date_sk", "trade_type").agg(
        F.sum("amount").alias("_amt"))
    day = Window.partitionBy("date_sk", "trade_type")
    with_total = by_key.withColumn("total_amount", F.sum("_amt").over(day).cast(TOTAL))
    named = (with_total
             .join(mart.dim_exchange_rate.select("rate_sk", "from_code", "to_code", "rate"),
                   "rate_sk")
             .join(mart.dim_date.select("date_sk", "year", "month", "day"), "date_sk"))
    return named.select("from_code", "to_code", "rate", "total_amount", "year", "month",
                        "day", "trade_type").distinct()


def transport_share(mart) -> DataFrame:
    """(transport, trade_count, pct) per transport name; pct of all facts, half up."""
    by_key = mart.fact_trade.groupBy("transport_sk").agg(F.count(F.lit(1)).alias("_n"))
    named = by_key.join(mart.dim_transport.select("transport_sk", "transport"),
                        "transport_sk")
    counts = named.groupBy("transport").agg(F.sum("_n").cast("bigint").alias("trade_count"))
    return share_of_total(counts, "trade_count")


def share_of_total(counts: DataFrame, col: str, scale: int = 0,
                   partition: list[str] | None = None) -> DataFrame:
    """Add ``pct``: 100 * col / total over ``partition`` (all rows if None), half up.

    Used on aggregated results only (one row per group), so the window is small.
    """
    w = Window.partitionBy(*(partition or []))
    return counts.withColumn("pct", percent_half_up(F.col(col), F.sum(col).over(w), scale))


def yearly_totals_by_type(mart) -> DataFrame:
    """(year, total_amount, trade_type) per year of the trade's date and type."""
    by_key = mart.fact_trade.groupBy("date_sk", "trade_type").agg(
        F.sum("amount").alias("_amt"))
    named = by_key.join(mart.dim_date.select("date_sk", "year"), "date_sk")
    return (named.groupBy("year", "trade_type").agg(_sum_amount("_amt").alias("total_amount"))
            .select("year", "total_amount", "trade_type"))


def top_exporters(mart, k: int = 10) -> DataFrame:
    """(rank, country, total_amount) of the k largest exporters, ties by country name."""
    totals = exports_by_country(mart)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("country").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("rank", "country", "total_amount")


def bloc_trade_matrix(mart) -> DataFrame:
    """All-time value and count between origin and destination blocs per trade type."""
    by_key = mart.fact_trade.groupBy("origin_sk", "destination_sk", "trade_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    named = (by_key.join(_country(mart, "origin_sk", "origin_bloc", "bloc"), "origin_sk")
             .join(_country(mart, "destination_sk", "destination_bloc", "bloc"),
                   "destination_sk"))
    return named.groupBy("origin_bloc", "destination_bloc", "trade_type").agg(
        F.sum("_n").cast("bigint").alias("trade_count"),
        _sum_amount("_amt").alias("total_amount"))


def approx_distinct_products_by_origin(mart, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per origin country name and trade type.

    HyperLogLog++ with relative standard deviation ``rsd``; its sketches merge map-side,
    so no product list is ever collected.
    """
    named = mart.fact_trade.join(_country(mart, "origin_sk", "country"), "origin_sk")
    return named.groupBy("country", "trade_type").agg(
        F.approx_count_distinct("product_sk", rsd).cast("bigint").alias("distinct_products"))


def approx_amount_quantiles(mart, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per trade type (rank error 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = mart.fact_trade.groupBy("trade_type").agg(
        F.count(F.lit(1)).alias("trade_count"), q.alias("_q"))
    return agg.select("trade_type", "trade_count",
                      *[F.col("_q")[i].cast("decimal(15,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def trade_volume_by_category(mart) -> DataFrame:
    """(category, trade_type, trade_count, volume, total_amount) per product category.

    The fact is aggregated by product key first; the category comes from the product
    dimension (products sharing a category name form one row; products of an unknown
    category are not in the mart).
    """
    by_key = mart.fact_trade.groupBy("product_sk", "trade_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
        F.sum("amount").alias("_amt"))
    named = by_key.join(mart.dim_product.select("product_sk", "category"), "product_sk")
    return named.groupBy("category", "trade_type").agg(
        F.sum("_n").cast("bigint").alias("trade_count"),
        F.sum("_q").cast("bigint").alias("volume"),
        _sum_amount("_amt").alias("total_amount"))
