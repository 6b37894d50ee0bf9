"""Report views: the star answers reshaped for charts, computed in Spark.

A dashboard shows these results directly; only chart-sized tables leave the cluster.
``refresh_dashboard_views`` stores all tab results of one mart as a versioned set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent_half_up
from ..functions.text import capitalized, word_title
from ..operators.keys import surrogate_key
from ..sources import storage
from . import star

SERIES_SUFFIX = "ação"  # chart label suffix: Export + ação = Exportação


def product_import_vs_export(mart) -> DataFrame:
    """(product, import_volume, export_volume) for every product name traded either way.

    One conditional aggregation replaces the full outer alignment of the import and
    export volumes; a side without trades shows 0.
    """
    by_key = (mart.fact_trade.filter(F.col("trade_type").isin("IMPORT", "EXPORT"))
              .groupBy("product_sk").agg(
                  F.sum(F.when(F.col("trade_type") == "IMPORT", F.col("quantity"))).alias("_i"),
                  F.sum(F.when(F.col("trade_type") == "EXPORT", F.col("quantity"))).alias("_e"),
                  F.count_if(F.col("trade_type") == "IMPORT").alias("_ni"),
                  F.count_if(F.col("trade_type") == "EXPORT").alias("_ne")))
    named = by_key.join(mart.dim_product.select("product_sk", "product"), "product_sk")
    g = named.groupBy("product").agg(
        F.sum("_i").alias("_i"), F.sum("_e").alias("_e"),
        F.sum("_ni").alias("_ni"), F.sum("_ne").alias("_ne"))
    return g.filter((F.col("_ni") > 0) | (F.col("_ne") > 0)).select(
        "product",
        F.coalesce(F.col("_i"), F.lit(0)).cast("bigint").alias("import_volume"),
        F.coalesce(F.col("_e"), F.lit(0)).cast("bigint").alias("export_volume"))


def series_label(trade_type, suffix: str = SERIES_SUFFIX):
    return F.concat(capitalized(trade_type), F.lit(suffix))


def yearly_series(mart, suffix: str = SERIES_SUFFIX) -> DataFrame:
    """(series, year, total_amount): one labeled yearly series per trade type."""
    totals = star.yearly_totals_by_type(mart)
    return totals.select(series_label(F.col("trade_type"), suffix).alias("series"),
                         "year", "total_amount")


def bloc_series(mart, trade_type: str = "EXPORT", combine: bool = True) -> DataFrame:
    """(bloc, full_date, total_amount) per origin bloc and date for one trade type.

    With ``combine`` the destination blocs of a day are summed into one point; without
    it each destination bloc stays a separate point of the origin bloc's series.
    """
    rows = star.bloc_trade_over_time(mart).filter(F.col("trade_type") == trade_type)
    rows = rows.select(F.col("origin_bloc").alias("bloc"),
                       F.make_date("year", "month", "day").alias("full_date"),
                       "total_amount")
    if not combine:
        return rows
    return rows.groupBy("bloc", "full_date").agg(
        F.sum("total_amount").cast("decimal(25,2)").alias("total_amount"))


def partner_shares_all_origins(mart) -> DataFrame:
    """(country, trade_type, partner, total_amount, pct) for every origin and type."""
    partners = star.trading_partners(mart)
    w = Window.partitionBy("country", "trade_type")
    return partners.select(
        "country", "trade_type", "partner", "total_amount",
        percent_half_up(F.col("total_amount"), F.sum("total_amount").over(w), 2).alias("pct"))


def partner_shares(mart, country: str, trade_type: str) -> DataFrame:
    """(partner, total_amount, pct) for one origin country name and trade type."""
    rows = star.trading_partners(mart).filter(
        (F.col("country") == country) & (F.col("trade_type") == trade_type))
    w = Window.partitionBy()
    return rows.select(
        "partner", "total_amount",
        percent_half_up(F.col("total_amount"), F.sum("total_amount").over(w), 2).alias("pct"))


def fx_pair_series(mart, from_code: str, to_code: str,
                   suffix: str = SERIES_SUFFIX) -> DataFrame:
    """(series, full_date, rate): a pair's rate on each traded date, per trade type."""
    rows = star.fx_rates_with_daily_trade(mart).filter(
        (F.col("from_code") == from_code) & (F.col("to_code") == to_code)
        & F.col("trade_type").isin("IMPORT", "EXPORT"))
    return rows.select(series_label(F.col("trade_type"), suffix).alias("series"),
                       F.make_date("year", "month", "day").alias("full_date"),
                       "rate").distinct()


def filter_values(mart) -> DataFrame:
    """(field, value, label): distinct origin countries and rate codes occurring in facts."""
    origins = mart.fact_trade.select(F.col("origin_sk").alias("country_sk")).distinct()
    countries = (origins.join(mart.dim_country.select("country_sk", "country"), "country_sk")
                 .select(F.lit("country").alias("field"), F.col("country").alias("value"))
                 .distinct()
                 .withColumn("label", word_title(F.col("value"))))
    rates = (mart.fact_trade.select("rate_sk").distinct()
             .join(mart.dim_exchange_rate.select("rate_sk", "from_code", "to_code"), "rate_sk"))
    codes = rates.select(F.explode(F.array(
        F.struct(F.lit("from_code").alias("field"), F.col("from_code").alias("value")),
        F.struct(F.lit("to_code").alias("field"), F.col("to_code").alias("value")))).alias("c")
    ).select("c.*").distinct().withColumn("label", F.col("value"))
    return countries.unionByName(codes).filter(F.col("value").isNotNull())


# The seven dashboard tabs and the query behind each.
DASHBOARD_VIEWS = {
    "exports_by_country": star.exports_by_country,
    "product_import_vs_export": product_import_vs_export,
    "yearly_series": yearly_series,
    "bloc_trade_over_time": star.bloc_trade_over_time,
    "trading_partners": star.trading_partners,
    "fx_rates_with_daily_trade": star.fx_rates_with_daily_trade,
    "transport_share": star.transport_share,
}


def refresh_dashboard_views(spark: SparkSession, mart, base: str) -> DataFrame:
    """Store every tab's result of one mart as a new version; return row counts.

    The new set becomes visible only when all seven results are written.
    """
    version = storage.new_version(base)
    counts = {}
    for name, query in DASHBOARD_VIEWS.items():
        path = f"{version}/{name}"
        storage.write_table(query(mart), path)
        counts[name] = spark.read.parquet(path).count()
    storage.commit_version(spark, version, mart.path, {"mart": mart.path, "row_counts": counts})
    return spark.createDataFrame(sorted(counts.items()), "view_name string, row_count bigint")


def dashboard_charts(spark: SparkSession, version: str, staging: str) -> DataFrame:
    """Every point of every chart, in drawing order, from the stored results in ``version``.

    (tab, choice, series, position, x, y): ``choice`` is what a tab's filter selects, ``series``
    the line or bar group, '' where a tab has none.  Bars and slices go by size, lines by x.
    Points are sorted in ranges and numbered across them, so a long series needs no single task.
    """
    stored = {name: spark.read.parquet(f"{version}/{name}") for name in DASHBOARD_VIEWS}
    none, both_ways = F.lit(""), F.col("trade_type").isin("IMPORT", "EXPORT")
    day = F.make_date("year", "month", "day")
    volumes = stored["product_import_vs_export"].select("product", F.explode(F.create_map(
        F.lit("IMPORT"), F.col("import_volume"), F.lit("EXPORT"), F.col("export_volume"))).alias("side", "volume"))
    blocs = stored["bloc_trade_over_time"].filter(both_ways).groupBy("trade_type", "origin_bloc", day.alias("day")).agg(F.sum("total_amount").alias("total"))
    rates = stored["fx_rates_with_daily_trade"].filter(both_ways).select(F.concat_ws("|", "from_code", "to_code").alias("pair"), "trade_type", day.alias("day"), "rate").distinct()
    # For each tab: its rows, choice, series, x, y and the measure whose largest values come first.
    tabs = {
        "exports_by_country": (stored["exports_by_country"], none, none, "country", "total_amount", "total_amount"),
        "product_import_vs_export": (volumes, none, "side", "product", "volume", None),
        "yearly_series": (stored["yearly_series"], none, "series", "year", "total_amount", None),
        "bloc_trade_over_time": (blocs, "trade_type", "origin_bloc", "day", "total", None),
        "trading_partners": (stored["trading_partners"].filter(both_ways), "country", "trade_type", "partner", "total_amount", "total_amount"),
        "fx_rates_with_daily_trade": (rates, "pair", "trade_type", "day", "rate", None),
        "transport_share": (stored["transport_share"], none, none, "transport", "pct", "trade_count"),
    }
    points = None
    for tab, (rows, choice, series, x, y, largest) in tabs.items():
        first = (-F.col(largest) if largest else F.lit(0)).cast("decimal(27,4)")
        own = rows.select(F.struct(F.lit(tab).alias("tab"), (F.col(choice) if isinstance(choice, str) else choice).alias("choice"),
                                   (F.col(series) if isinstance(series, str) else series).alias("series"), first.alias("first"),
                                   F.col(x).cast("string").alias("x"), F.col(y).cast("decimal(27,4)").alias("y")).alias("point"))
        points = own if points is None else points.unionByName(own)
    numbered = surrogate_key(points, "point", "number", staging).select("point.*", "number")
    starts = numbered.groupBy("tab", "choice", "series").agg(F.min("number").alias("start"))
    return (numbered.join(starts, ["tab", "choice", "series"]).orderBy("number")
            .select("tab", "choice", "series", (F.col("number") - F.col("start") + 1).cast("int").alias("position"), "x", "y"))
