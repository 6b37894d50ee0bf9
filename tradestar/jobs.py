"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds one Parquet file per source table (``trades.parquet`` ...).
Results that a job stores go under ``dataset_root(spark, source_dir)`` in shared storage
(see ``tradestar.sources.storage``), always into new version folders, so a job never
overwrites what another run wrote.  Queries "on the star" read the published mart of the
folder, which the first of them builds (once per state of the input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .operators import cleaning, fx, integrity
from .operators.keys import dimension_key_lookup as _lookup
from .operators.keys import surrogate_key as _surrogate_key
from .plans import comparisons as _comparisons
from .plans import deletion as _deletion
from .plans import lateness as _lateness
from .plans import mart as _mart
from .plans import prices as _prices
from .plans import staging as _staging
from .plans import source as _source
from .plans import star as _star
from .plans import summaries as _summaries
from .plans import views as _views
from .sources import storage
from .sources.specs import AMOUNT_LIMIT, AMOUNT_TYPE, SOURCE_SPECS, TRADE_COLUMNS
from .sources.tables import load_sources, read_source
from .sources.writers import append_rows


def _with_fields(schema, *extra):
    """A copy of ``schema`` with extra (name, type) fields appended."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in extra])


def _src(spark, source_dir, *names):
    return load_sources(spark, source_dir, list(names) if names else None)


def _out(spark, source_dir, job: str) -> str:
    """A new version folder for a job's stored output."""
    return storage.new_version(f"{storage.dataset_root(spark, source_dir)}/{job}")


def _quotes(spark, source_dir) -> DataFrame:
    return fx.fx_quotes_from_json(read_source(spark, source_dir, "fx_responses"))


# ---------------------------------------------------------------- mart build

def build_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the star schema; (table_name, row_count) per stored table."""
    return _mart.run_build_mart(spark, source_dir)


def rebuild_mart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leave exactly one complete, published mart of the input; its row counts."""
    return _mart.rebuild_mart_after_stop(spark, source_dir)


def dim_product(spark, source_dir):
    """Product dimension of the published mart: products with a known category, names and codes upper-cased, keyed by product id."""
    return _mart.current_mart(spark, source_dir).dim_product


def dim_transport(spark, source_dir):
    """Transport dimension of the published mart: every mode, name upper-cased, keyed by id."""
    return _mart.current_mart(spark, source_dir).dim_transport


def dim_country(spark, source_dir):
    """Country dimension of the published mart: countries with a known bloc, names and codes upper-cased, keyed by country id."""
    return _mart.current_mart(spark, source_dir).dim_country


def dim_exchange_rate(spark, source_dir):
    """Rate dimension of the published mart: rates with both currencies, rate and codes resolved from provider quotes, keyed by rate id."""
    return _mart.current_mart(spark, source_dir).dim_exchange_rate


def dim_date(spark, source_dir):
    """Date dimension of the published mart: the distinct rate dates with their parts, keyed in date order."""
    return _mart.current_mart(spark, source_dir).dim_date


def fact_trade(spark, source_dir):
    """Trade fact of the published mart: one row per clean trade found in every dimension."""
    return _mart.current_mart(spark, source_dir).fact_trade


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact versus its candidate trades per upper-cased type: counts, sums, drops."""
    src = _src(spark, source_dir, "trades", "trade_types", "exchange_rates")
    mart = _mart.current_mart(spark, source_dir)
    cands = cleaning.fact_candidates(src["trades"], src["trade_types"], src["exchange_rates"],
                                     _staging.clean_trades(spark, source_dir))
    s = cands.groupBy("trade_type").agg(F.count(F.lit(1)).alias("source_count"),
                                        F.sum("amount").alias("source_amount"))
    f = mart.fact_trade.groupBy("trade_type").agg(F.count(F.lit(1)).alias("fact_count"),
                                                  F.sum("amount").alias("fact_amount"))
    j = s.join(f, "trade_type", "full")
    zero = F.lit(0)
    return j.select(
        "trade_type",
        F.coalesce("source_count", zero).cast("bigint").alias("source_count"),
        F.coalesce("source_amount", zero).cast("decimal(28,2)").alias("source_amount"),
        F.coalesce("fact_count", zero).cast("bigint").alias("fact_count"),
        F.coalesce("fact_amount", zero).cast("decimal(28,2)").alias("fact_amount"),
        (F.coalesce("source_count", zero) - F.coalesce("fact_count", zero))
        .cast("bigint").alias("dropped"))


def check_mart_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key checks of the published mart, stored next to it; (table_name, rule, violations)."""
    mart = _mart.current_mart(spark, source_dir)
    path = storage.new_version(mart.path + "/_integrity")
    storage.write_table(integrity.check_mart_integrity(mart), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- star queries

def _on_star(query, *args):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return query(_mart.current_mart(spark, source_dir), *args)
    job.__doc__ = query.__doc__
    return job


exports_by_country = _on_star(_star.exports_by_country)
export_volume_by_product = _on_star(_star.export_volume_by_product)
import_volume_by_product = _on_star(_star.import_volume_by_product)
bloc_trade_over_time = _on_star(_star.bloc_trade_over_time)
trading_partners = _on_star(_star.trading_partners)
fx_rates_with_daily_trade = _on_star(_star.fx_rates_with_daily_trade)
transport_share = _on_star(_star.transport_share)
yearly_totals_by_type = _on_star(_star.yearly_totals_by_type)
top_exporters = _on_star(_star.top_exporters, 10)
bloc_trade_matrix = _on_star(_star.bloc_trade_matrix)
trade_volume_by_category = _on_star(_star.trade_volume_by_category)
approx_distinct_products_by_origin = _on_star(_star.approx_distinct_products_by_origin)
approx_amount_quantiles = _on_star(_star.approx_amount_quantiles)
product_import_vs_export = _on_star(_views.product_import_vs_export)
yearly_series = _on_star(_views.yearly_series)
bloc_series = _on_star(_views.bloc_series, "EXPORT", True)
partner_shares = _on_star(_views.partner_shares, "CHINA", "EXPORT")
partner_shares_all_origins = _on_star(_views.partner_shares_all_origins)
fx_pair_series = _on_star(_views.fx_pair_series, "USD", "BRL")
filter_values = _on_star(_views.filter_values)


def refresh_dashboard_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all seven dashboard tab results of the published mart; (view_name, row_count)."""
    mart = _mart.current_mart(spark, source_dir)
    base = f"{storage.dataset_root(spark, source_dir)}/dashboard"
    return _views.refresh_dashboard_views(spark, mart, base)


def dashboard_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The points of every dashboard chart in drawing order, from the stored tab results."""
    mart = _mart.current_mart(spark, source_dir)
    base = f"{storage.dataset_root(spark, source_dir)}/dashboard"
    found = storage.latest_version(spark, base, mart.path)
    if found is None:  # nobody stored the results of this mart yet
        _views.refresh_dashboard_views(spark, mart, base)
        found = storage.latest_version(spark, base, mart.path)
    return _views.dashboard_charts(spark, found[0], _out(spark, source_dir, "chart_points"))


trade_cube = _on_star(_comparisons.trade_cube)
trade_by_tariff_level = _on_star(_comparisons.trade_by_tariff_level)
trade_balance = _on_star(_comparisons.trade_balance)
comparative_advantage = _on_star(_comparisons.comparative_advantage)


def trade_value_in_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade value in dollars per year, origin country and trade type, with the number of trades converted."""
    mart = _mart.current_mart(spark, source_dir)
    quotes = spark.read.parquet(mart.path + "/fx_quotes")  # stored with the mart
    return _comparisons.trade_value_in_usd(mart, quotes, read_source(spark, source_dir, "country_currency"))


trade_price_index = _on_star(_prices.trade_price_index)


def unusual_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades whose unit price lies far from what the same product usually costs."""
    return _prices.unusual_unit_prices(_mart.current_mart(spark, source_dir), _out(spark, source_dir, "unit_prices"))


def year_to_date_trade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and year-to-date trade per exporting country, from the stored daily summaries."""
    mart = _mart.current_mart(spark, source_dir)
    daily = _summaries.daily_summaries(spark, mart, f"{storage.dataset_root(spark, source_dir)}/daily_summaries")
    return _summaries.year_to_date_trade(mart, daily)


def delete_from_mart(spark: SparkSession, source_dir: str, table: str = "blocs", ids=(7,)) -> DataFrame:
    """The fact of the published mart after deleting some source rows and all that depends on them.

    The result is published apart, since the source tables still hold the rows.
    """
    target = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    left = _deletion.delete_from_mart(spark, _mart.current_mart(spark, source_dir), _src(spark, source_dir), table, target,
                                      f"{storage.dataset_root(spark, source_dir)}/mart_after_delete")
    return left.fact_trade


def late_trade_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the share of trades dated before trades with smaller ids, and how late they are."""
    return _lateness.late_trade_share(_staging.clean_trades(spark, source_dir), read_source(spark, source_dir, "exchange_rates"),
                                      _out(spark, source_dir, "dated_trades"))


# ---------------------------------------------------------------- source queries

def _on_sources(query, tables, *args):
    """A source-table query run on the stored cleaned trades of the input."""
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return query(_src(spark, source_dir, *tables), *args,
                     clean=_staging.clean_trades(spark, source_dir))
    job.__doc__ = query.__doc__
    return job


source_exports_by_country = _on_sources(
    _source.source_exports_by_country, ("countries", "trade_types"), "EXPORT")
source_totals_by_origin_all_types = _on_sources(
    _source.source_exports_by_country, ("countries", "trade_types"), None)
source_export_volume_by_product = _on_sources(
    _source.source_volume_by_product, ("trade_types", "products"), "EXPORT")
source_import_volume_by_product = _on_sources(
    _source.source_volume_by_product, ("trade_types", "products"), "IMPORT")
source_bloc_totals = _on_sources(
    _source.source_bloc_totals, ("countries", "blocs", "exchange_rates"))
source_trading_partners = _on_sources(_source.source_trading_partners, ("countries",))
_IMPACT_TABLES = ("trade_types", "countries", "products", "exchange_rates", "currencies")
fx_impact_exports = _on_sources(_source.fx_impact, _IMPACT_TABLES, "EXPORT")
fx_impact_imports = _on_sources(_source.fx_impact, _IMPACT_TABLES, "IMPORT")
source_transport_share = _on_sources(_source.source_transport_share, ("transports",))
source_exports_by_year = _on_sources(
    _source.source_totals_by_year, ("trade_types", "exchange_rates"), "EXPORT")
source_imports_by_year = _on_sources(
    _source.source_totals_by_year, ("trade_types", "exchange_rates"), "IMPORT")


# ---------------------------------------------------------------- loading and cleaning

def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored trade row once, with its stored types; the scan is split by file
    blocks, so the row multiset does not depend on how many tasks read it."""
    return read_source(spark, source_dir, "trades")


def typed_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade rows that fit the declared schema, typed; the others stored apart.

    One pass writes every row once, split by whether it conforms.
    """
    trades = read_source(spark, source_dir, "trades")
    fits = (~cleaning.any_null(TRADE_COLUMNS)) & (F.abs(F.col("amount")) < AMOUNT_LIMIT)
    path = _out(spark, source_dir, "typed_trades")
    storage.write_table(trades.withColumn("conforms", F.coalesce(fits, F.lit(False))),
                        path, ["conforms"])
    stored = spark.read.schema(_with_fields(SOURCE_SPECS["trades"].schema,
                                           ("conforms", T.BooleanType()))).parquet(path)
    return stored.filter(F.col("conforms")).select(
        *[F.col(c).cast(AMOUNT_TYPE).alias(c) if c == "amount" else F.col(c)
          for c in TRADE_COLUMNS])


def dedupe_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades without re-ingested repeats; conflicting ids stored apart with their rows.

    One pass finds both sets (partitions ``conflict=false`` and ``conflict=true``).
    """
    path = _out(spark, source_dir, "distinct_trades")
    storage.write_table(cleaning.distinct_trades(read_source(spark, source_dir, "trades")), path, ["conflict"])
    stored = spark.read.schema(_with_fields(SOURCE_SPECS["trades"].schema, ("conflict", T.BooleanType()))).parquet(path)
    storage.write_table(stored.filter("conflict").select(*TRADE_COLUMNS), _out(spark, source_dir, "conflicting_trades"))
    return stored.filter(~F.col("conflict")).select(*TRADE_COLUMNS)


def quarantine_bad_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trade rows with status and reason, stored as accepted and rejected sets.

    One pass writes both sets (partitions ``status=accepted`` and ``status=rejected``).
    """
    src = _src(spark, source_dir, "trades", "trade_types", "countries", "products",
               "transports", "exchange_rates")
    rows = cleaning.quarantine_bad_trades(src["trades"], src)
    path = _out(spark, source_dir, "trades_by_status")
    storage.write_table(rows, path, ["status"])
    stored = spark.read.schema(_with_fields(SOURCE_SPECS["trades"].schema,
                                           ("reason", T.StringType()), ("status", T.StringType()))).parquet(path)
    return stored.select(*TRADE_COLUMNS, "status", "reason")


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per table, column and rule; the findings are stored."""
    path = _out(spark, source_dir, "validation")
    storage.write_table(integrity.validate_sources(_src(spark, source_dir)), path)
    return spark.read.parquet(path)


def check_not_null(spark, source_dir):
    """(id, column_name, null_rows) for every trade id and column holding a NULL."""
    return integrity.check_not_null(read_source(spark, source_dir, "trades"))


def check_unique(spark, source_dir):
    """Repeated values of the declared primary and unique keys of the source tables."""
    return integrity.check_unique(_src(spark, source_dir))


def check_foreign_keys(spark, source_dir):
    """Orphan values of the ten source foreign keys, with the number of rows holding each."""
    return integrity.check_foreign_keys(_src(spark, source_dir))


def check_type_limits(spark, source_dir):
    """Values too long or too large for the types the source declares."""
    return integrity.check_type_limits(_src(spark, source_dir))


def cascade_delete(spark: SparkSession, source_dir: str, table: str = "blocs",
                   ids=(7,)) -> DataFrame:
    """Delete rows and their dependents; the remaining tables are stored, the removed
    (table_name, id, removed_rows) returned."""
    tables = _src(spark, source_dir)
    target = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    removed, remaining = integrity.cascade_delete(tables, table, target)
    path = _out(spark, source_dir, "after_delete")
    storage.write_table(removed, path + "/_removed")
    for name, df in remaining.items():
        storage.write_table(df, f"{path}/{name}")
    storage.commit_version(spark, path, "", {"table": table, "ids": list(ids)})
    return spark.read.parquet(path + "/_removed")


def append_to_mart_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dim_country, append the same rows once, and read the table back."""
    src = _src(spark, source_dir, "countries", "blocs")
    dim = _mart.dim_country(src["countries"], src["blocs"])
    path = _out(spark, source_dir, "appended_dim_country")
    storage.write_table(dim, path)
    append_rows(spark, path, spark.read.parquet(path))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- keys and text

def uppercase_columns(spark, source_dir):
    """Countries with name and ISO code upper-cased, other columns and rows unchanged."""
    from .functions.text import uppercase_columns as upper_cols
    return upper_cols(read_source(spark, source_dir, "countries"), ["name", "iso_code"])


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trade ids numbered 1..N in ascending order (``id_sk``)."""
    trades = read_source(spark, source_dir, "trades")
    return _surrogate_key(trades, "id", "id_sk", _out(spark, source_dir, "trade_id_keys"),
                          distinct=True)


def dimension_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trade rows with origin_id swapped for dim_country's key as origin_sk."""
    src = _src(spark, source_dir, "trades", "countries", "blocs")
    dim = _mart.dim_country(src["countries"], src["blocs"])
    return _lookup(src["trades"].distinct(), dim, "origin_id", "country_id", "country_sk",
                   "origin_sk")


# ---------------------------------------------------------------- exchange rates

def country_to_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country with the currency of its ISO code (matched upper-cased; NULL when unknown)."""
    src = _src(spark, source_dir, "countries", "country_currency")
    return fx.country_to_currency(src["countries"].select("id", "iso_code"), "iso_code",
                                  src["country_currency"])


def fx_quotes_from_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily quotes from the stored responses; stored as a new version of the table."""
    base = f"{storage.dataset_root(spark, source_dir)}/fx_quotes"
    path = storage.new_version(base)
    storage.write_table(_quotes(spark, source_dir), path + "/quotes")
    storage.commit_version(spark, path, "", {})
    return spark.read.parquet(path + "/quotes")


def _rate_rows(spark, source_dir):
    src = _src(spark, source_dir, "exchange_rates", "currencies", "country_currency")
    return src, fx.rate_rows_with_codes(src["exchange_rates"], src["currencies"])


def fx_rate_lookup(spark, source_dir):
    """For each coded rate row, the latest quote of its exact pair at most seven days old."""
    _, rows = _rate_rows(spark, source_dir)
    return fx.fx_rate_lookup(rows, _quotes(spark, source_dir))


def _resolved(spark, source_dir):
    src, rows = _rate_rows(spark, source_dir)
    return fx.fx_resolve_fallback(rows, _quotes(spark, source_dir), src["country_currency"])


def fx_resolve_fallback(spark, source_dir):
    """Each coded rate row resolved by four readings of its codes, with the tier that resolved it."""
    return _resolved(spark, source_dir).select(
        "id", "rate_date", F.col("resolved_from_code").alias("from_code"),
        F.col("resolved_to_code").alias("to_code"), F.col("resolved_rate").alias("rate"),
        "tier")


def fx_resolution_summary(spark, source_dir):
    """Number of rate rows per resolving tier, NULL for rows no tier resolves."""
    return fx.fx_resolution_summary(_resolved(spark, source_dir))


def unresolved_rate_rows(spark, source_dir):
    """Stored rate rows that no tier resolves, with stored and repaired codes."""
    return fx.unresolved_rate_rows(_resolved(spark, source_dir))


def fx_quote_gaps(spark, source_dir):
    """Business days inside each quoted pair's span that have no usable quote."""
    return fx.fx_quote_gaps(_quotes(spark, source_dir))


def currency_code_repair(spark, source_dir):
    """Each currency code classified as a quoted currency, a country code or unknown, and repaired."""
    src = _src(spark, source_dir, "currencies", "country_currency")
    return fx.currency_code_repair(src["currencies"], src["country_currency"],
                                   _quotes(spark, source_dir))


def fx_rate_changes(spark, source_dir):
    """Each stored rate row with the previous rate of its pair and the change since then."""
    return fx.fx_rate_changes(read_source(spark, source_dir, "exchange_rates"))


# ---------------------------------------------------------------- streaming

def stream_yearly_totals_by_type(spark, source_dir):
    """Yearly totals per trade type, kept current while trades stream in."""
    from .streaming.trades import stream_yearly_totals_by_type as run
    return run(spark, source_dir)


def stream_exports_by_country(spark, source_dir):
    """Export value per country name, kept current while trades stream in."""
    from .streaming.trades import stream_exports_by_country as run
    return run(spark, source_dir)


def stream_transport_share(spark, source_dir):
    """Trade count and share per transport mode, kept current while trades stream in."""
    from .streaming.trades import stream_transport_share as run
    return run(spark, source_dir)


def stream_trade_quarantine(spark, source_dir):
    """Streaming trades validated into accepted and rejected sets, with the first failed reason."""
    from .streaming.trades import stream_trade_quarantine as run
    return run(spark, source_dir)


def stream_fx_quotes(spark, source_dir):
    """The daily quote table, kept current while provider responses stream in."""
    from .streaming.quotes import stream_fx_quotes as run
    return run(spark, source_dir)
