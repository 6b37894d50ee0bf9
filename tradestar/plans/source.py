"""Analytical queries on the normalized source tables, without a mart.

These keep names as stored, match trade types exactly as stored (``Export`` is not
``EXPORT``) and use the stored exchange rates.  Trades are cleaned first: exact repeats
count once and ids carrying differing rows are left out.  Each function takes the cleaned
trades as ``clean`` (the stored table of ``plans.staging``) or cleans ``src["trades"]``.  Like the star queries, they
aggregate trades by the foreign keys they need before joining the reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import dedupe_trades
from ..operators.fx import fx_rate_changes
from .star import share_of_total

TOTAL = "decimal(28,2)"


def _type_ids(trade_types: DataFrame, name: str) -> DataFrame:
    return trade_types.filter(F.col("name") == name).select(F.col("id").alias("type_id"))


def _of_type(trades: DataFrame, trade_types: DataFrame, name: str | None) -> DataFrame:
    if name is None:
        return trades
    return trades.join(_type_ids(trade_types, name), "type_id", "left_semi")


def _clean(src: dict, clean: DataFrame | None) -> DataFrame:
    return dedupe_trades(src["trades"]) if clean is None else clean


def source_exports_by_country(src: dict, trade_type: str | None = "EXPORT",
                              clean: DataFrame | None = None) -> DataFrame:
    """(country, total_amount) per country name as stored; 0 for countries without trade.

    ``trade_type=None`` counts every trade whatever its type.
    """
    trades = _of_type(_clean(src, clean), src["trade_types"], trade_type)
    by_origin = trades.groupBy("origin_id").agg(F.sum("amount").alias("_amt"))
    countries = src["countries"].select(F.col("id").alias("origin_id"),
                                        F.col("name").alias("country"))
    joined = countries.join(by_origin, "origin_id", "left")
    return joined.groupBy("country").agg(
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(TOTAL).alias("total_amount"))


def source_volume_by_product(src: dict, trade_type: str,
                             clean: DataFrame | None = None) -> DataFrame:
    """(product, volume) per product name as stored, for one exact type name."""
    trades = _of_type(_clean(src, clean), src["trade_types"], trade_type)
    by_product = trades.groupBy("product_id").agg(F.sum("quantity").alias("_q"))
    products = src["products"].select(F.col("id").alias("product_id"),
                                      F.col("name").alias("product"))
    return (by_product.join(products, "product_id").groupBy("product")
            .agg(F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("volume")))


def source_bloc_totals(src: dict, clean: DataFrame | None = None) -> DataFrame:
    """(bloc, total_amount) per origin bloc name, all types, rate row required."""
    trades = _clean(src, clean)
    by_key = trades.groupBy("origin_id", "rate_id").agg(F.sum("amount").alias("_amt"))
    rates = src["exchange_rates"].select(F.col("id").alias("rate_id"))
    by_origin = (by_key.join(rates, "rate_id", "left_semi")
                 .groupBy("origin_id").agg(F.sum("_amt").alias("_amt")))
    blocs = src["blocs"].select(F.col("id").alias("bloc_id"), F.col("name").alias("bloc"))
    countries = src["countries"].select(F.col("id").alias("origin_id"), "bloc_id")
    named = by_origin.join(countries, "origin_id").join(blocs, "bloc_id")
    return named.groupBy("bloc").agg(
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(TOTAL).alias("total_amount"))


def source_trading_partners(src: dict, clean: DataFrame | None = None) -> DataFrame:
    """(country, partner, total_amount) per directed pair of names as stored."""
    trades = _clean(src, clean)
    by_key = trades.groupBy("origin_id", "destination_id").agg(F.sum("amount").alias("_amt"))
    c = src["countries"]
    named = (by_key.join(c.select(F.col("id").alias("origin_id"), F.col("name").alias("country")),
                         "origin_id")
             .join(c.select(F.col("id").alias("destination_id"),
                            F.col("name").alias("partner")), "destination_id"))
    return named.groupBy("country", "partner").agg(
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(TOTAL).alias("total_amount"))


def fx_impact(src: dict, trade_type: str, clean: DataFrame | None = None) -> DataFrame:
    """Per trade of one exact type: its stored rate's change and change times quantity.

    The previous rate comes from ``fx_rate_changes`` over all rate rows, so an untraded
    rate can be the previous one.  Trades need their rate, origin, destination, product
    and both rate currencies to exist.
    """
    trades = _of_type(_clean(src, clean), src["trade_types"], trade_type)
    types = src["trade_types"].select(F.col("id").alias("type_id"),
                                      F.col("name").alias("trade_type"))
    changes = fx_rate_changes(src["exchange_rates"]).select(
        F.col("id").alias("rate_id"), "from_currency_id", "to_currency_id", "rate_date",
        "rate", "previous_rate", "rate_change")
    cur = src["currencies"]
    c = src["countries"]
    joined = (trades.join(types, "type_id")
              .join(changes, "rate_id")
              .join(c.select(F.col("id").alias("origin_id"), F.col("name").alias("origin")),
                    "origin_id")
              .join(c.select(F.col("id").alias("destination_id"),
                             F.col("name").alias("destination")), "destination_id")
              .join(src["products"].select(F.col("id").alias("product_id"),
                                           F.col("name").alias("product")), "product_id")
              .join(cur.select(F.col("id").alias("from_currency_id"),
                               F.col("name").alias("from_name")), "from_currency_id")
              .join(cur.select(F.col("id").alias("to_currency_id"),
                               F.col("name").alias("to_name")), "to_currency_id"))
    return joined.select(
        F.col("id").alias("trade_id"), "origin", "destination", "product", "trade_type",
        "from_name", "to_name", "rate_date", "rate", "previous_rate", "rate_change",
        "amount", "quantity",
        (F.col("rate_change") * F.col("quantity")).cast("decimal(26,4)").alias("impact"))


def source_transport_share(src: dict, clean: DataFrame | None = None) -> DataFrame:
    """(transport, trade_count, pct) per transport name as stored, any type."""
    trades = _clean(src, clean)
    by_key = trades.groupBy("transport_id").agg(F.count(F.lit(1)).alias("_n"))
    modes = src["transports"].select(F.col("id").alias("transport_id"),
                                     F.col("name").alias("transport"))
    counts = (by_key.join(modes, "transport_id").groupBy("transport")
              .agg(F.sum("_n").cast("bigint").alias("trade_count")))
    return share_of_total(counts, "trade_count")


def source_totals_by_year(src: dict, trade_type: str,
                          clean: DataFrame | None = None) -> DataFrame:
    """(year, total_amount) per year of the trade's rate date, one exact type name."""
    trades = _of_type(_clean(src, clean), src["trade_types"], trade_type)
    by_rate = trades.groupBy("rate_id").agg(F.sum("amount").alias("_amt"))
    rates = src["exchange_rates"].select(F.col("id").alias("rate_id"),
                                         F.year("rate_date").alias("year"))
    return (by_rate.join(rates, "rate_id").groupBy("year")
            .agg(F.coalesce(F.sum("_amt"), F.lit(0)).cast(TOTAL).alias("total_amount"))
            .select(F.col("year").cast("int").alias("year"), "total_amount"))
