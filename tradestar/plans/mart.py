"""The trade star schema: five dimensions and one fact, built and published whole.

``build_mart`` reads the eleven source tables with their declared schemas, stores the
source validation findings and the daily quote table, stores the five dimensions, then
the fact, each written once and read back so later steps join stored tables instead of
recomputing them.  The mart becomes visible only when its manifest is written, after all
six tables; a stopped build leaves an uncommitted version that readers never see.

Keys: every dimension is numbered 1..N by its natural key.  Reference lists that do not
grow with the data (transport modes, countries) use one window; products, rates, dates
and trades use the distributed ``surrogate_key``.  Trades are numbered before the
dimension lookups, so trades lost to a missing dimension row leave gaps in trade_sk.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import all_true
from ..functions.text import uppercase_columns
from ..operators import fx
from ..operators.cleaning import dedupe_trades, typed_trades
from ..operators.keys import lookup, small_surrogate_key, surrogate_key
from ..sources import storage
from ..sources.specs import AMOUNT_TYPE, FACT_DIMENSION_KEYS, MART_SCHEMAS, MART_TABLES
from ..sources.tables import load_sources, source_paths

#: Folders of the stored fact.  Type names can be empty or differ by case, ids cannot.
FACT_PARTITION = "type_id"
#: Raise it when the same sources give another mart.
FORMAT_VERSION = 1


@dataclass
class Mart:
    """The six stored tables of one published mart."""

    path: str
    dim_product: DataFrame
    dim_transport: DataFrame
    dim_country: DataFrame
    dim_exchange_rate: DataFrame
    dim_date: DataFrame
    fact_trade: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# ---------------------------------------------------------------- dimensions

def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with a known category; name, tariff code and category upper-cased."""
    cats = categories.select(F.col("id").alias("category_id"),
                             F.col("name").alias("category"))
    rows = products.join(cats, "category_id", "inner").select(
        F.col("id").alias("product_id"), F.col("name").alias("product"),
        "tariff_code", "category")
    return uppercase_columns(rows, ["product", "tariff_code", "category"])


def dim_product(products: DataFrame, categories: DataFrame, staging: str | None = None):
    """The product rows, numbered by product id."""
    keyed = surrogate_key(product_rows(products, categories), "product_id", "product_sk", staging)
    return keyed.select(*MART_SCHEMAS["dim_product"].fieldNames())


def transport_rows(transports: DataFrame) -> DataFrame:
    """Every transport mode, used or not, with its name upper-cased."""
    return transports.select(F.col("id").alias("transport_id"),
                             F.upper("name").alias("transport"))


def dim_transport(transports: DataFrame) -> DataFrame:
    """The transport modes, numbered by id."""
    return small_surrogate_key(transport_rows(transports), "transport_id", "transport_sk").select(
        *MART_SCHEMAS["dim_transport"].fieldNames())


def country_rows(countries: DataFrame, blocs: DataFrame) -> DataFrame:
    """Countries with a known bloc; name, ISO code and bloc upper-cased."""
    b = blocs.select(F.col("id").alias("bloc_id"), F.col("name").alias("bloc"))
    rows = countries.join(b, "bloc_id", "inner").select(
        F.col("id").alias("country_id"), F.col("name").alias("country"), "iso_code", "bloc")
    return uppercase_columns(rows, ["country", "iso_code", "bloc"])


def dim_country(countries: DataFrame, blocs: DataFrame) -> DataFrame:
    """The countries, numbered by id."""
    return small_surrogate_key(country_rows(countries, blocs), "country_id", "country_sk").select(
        *MART_SCHEMAS["dim_country"].fieldNames())


def exchange_rate_candidates(sources: dict[str, DataFrame], quotes: DataFrame) -> DataFrame:
    """Rate rows with resolved rate and codes, ``tier`` and ``fits`` (see fx)."""
    resolved = fx.resolved_rates(sources["exchange_rates"], sources["currencies"], quotes,
                                 sources["country_currency"])
    return fx.exchange_rate_rows(resolved)


def rate_rows(candidates: DataFrame) -> DataFrame:
    """Rate rows whose final rate fits the declared type."""
    return candidates.filter("fits").select(
        "rate_id", "rate_date", "from_name", "from_code", "to_name", "to_code", "rate")


def dim_exchange_rate(candidates: DataFrame, staging: str | None = None) -> DataFrame:
    """The rate rows, numbered by rate id."""
    keyed = surrogate_key(rate_rows(candidates), "rate_id", "rate_sk", staging)
    return keyed.select(*MART_SCHEMAS["dim_exchange_rate"].fieldNames())


def date_rows(rate_dim: DataFrame) -> DataFrame:
    """The distinct dates of the rate dimension with their parts."""
    return rate_dim.select(F.col("rate_date").alias("full_date")).distinct().select(
        "full_date", F.year("full_date").alias("year"),
        F.month("full_date").alias("month"), F.dayofmonth("full_date").alias("day"))


def dim_date(rate_dim: DataFrame, staging: str | None = None) -> DataFrame:
    """Distinct dates of the rate dimension with their parts, numbered in date order."""
    keyed = surrogate_key(date_rows(rate_dim), "full_date", "date_sk", staging)
    return keyed.select(*MART_SCHEMAS["dim_date"].fieldNames())


def trade_rows(sources: dict[str, DataFrame], dims: dict[str, DataFrame],
               clean: DataFrame | None = None) -> DataFrame:
    """Clean trades with their dimension keys (NULL where a dimension lacks them) and type id."""
    cands = typed_trades(sources["trades"], sources["trade_types"], clean)
    prod = dims["dim_product"].select("product_id", "product_sk")
    trans = dims["dim_transport"].select("transport_id", "transport_sk")
    orig = dims["dim_country"].select(F.col("country_id").alias("origin_id"),
                                      F.col("country_sk").alias("origin_sk"))
    dest = dims["dim_country"].select(F.col("country_id").alias("destination_id"),
                                      F.col("country_sk").alias("destination_sk"))
    dated = (dims["dim_exchange_rate"].select("rate_id", "rate_sk", "rate_date")
             .join(dims["dim_date"].select(F.col("full_date").alias("rate_date"), "date_sk"),
                   "rate_date", "left").drop("rate_date"))
    # Every stored rate, with its keys where the dimension has it: the trades meet the rates once.
    rate = sources["exchange_rates"].select(F.col("id").alias("rate_id")).distinct().join(dated, "rate_id", "left")
    looked = (cands.join(lookup(rate, sources["exchange_rates"]), "rate_id").join(lookup(prod, dims["dim_product"]), "product_id", "left")
              .join(trans, "transport_id", "left")
              .join(orig, "origin_id", "left").join(dest, "destination_id", "left"))
    return looked.select(
        F.col("id").alias("trade_id"), "transport_sk", "origin_sk", "destination_sk",
        "product_sk", "date_sk", "rate_sk", F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
        "quantity", "trade_type", FACT_PARTITION)


def in_every_dimension(trades: DataFrame) -> DataFrame:
    """The trades that have all their dimension keys."""
    return trades.filter(all_true([F.col(k).isNotNull() for k, _ in FACT_DIMENSION_KEYS]))


def fact_trade(sources: dict[str, DataFrame], dims: dict[str, DataFrame],
               staging: str | None = None,
               clean: DataFrame | None = None) -> DataFrame:
    """One row per clean trade found in every dimension, numbered by trade id, and its type id.

    Candidates are numbered before the lookups.  The lookups are left joins on the
    candidates before numbering, so numbering sorts each trade once; rows missing a
    dimension are dropped afterwards.  Raw trades are cleaned in the order of their ids, so
    cleaning and numbering share one move.
    """
    clean = dedupe_trades(sources["trades"], by_id_range=True) if clean is None else clean
    keyed = surrogate_key(trade_rows(sources, dims, clean), "trade_id", "trade_sk", staging)
    return in_every_dimension(keyed).select(*MART_SCHEMAS["fact_trade"].fieldNames(), FACT_PARTITION)


# ---------------------------------------------------------------- build and publish

def mart_base(spark: SparkSession, source_dir: str) -> str:
    return storage.dataset_root(spark, source_dir) + "/mart"


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    return storage.inputs_digest(spark, source_paths(source_dir), FORMAT_VERSION)


# Static tables the dimensions are built from (everything but the trades).
DIMENSION_SOURCES = ["products", "categories", "transports", "countries", "blocs",
                     "exchange_rates", "currencies", "country_currency", "fx_responses"]


def inputs_fingerprint(spark: SparkSession, source_dir: str, tables) -> str:
    """Digest of the state of some input tables."""
    return storage.inputs_digest(spark, source_paths(source_dir, list(tables)), FORMAT_VERSION)


def published_dimensions(spark: SparkSession, source_dir: str):
    """The dimensions of the newest published mart, if built from the same static
    tables as ``source_dir`` holds now; otherwise None."""
    found = storage.latest_version(spark, mart_base(spark, source_dir))
    if found and found[1].get("static") == inputs_fingerprint(spark, source_dir,
                                                              DIMENSION_SOURCES):
        return open_dimensions(spark, found[0])
    return None


def _store(spark, df: DataFrame, path: str, schema, partition_by=None) -> DataFrame:
    storage.write_table(df, path, partition_by)
    return storage.read_table(spark, path, schema)


def build_mart(spark: SparkSession, source_dir: str, base: str | None = None):
    """Build and publish a mart from the source folder; returns the ``Mart``."""
    base = base or mart_base(spark, source_dir)
    fingerprint = source_fingerprint(spark, source_dir)
    static = inputs_fingerprint(spark, source_dir, DIMENSION_SOURCES)
    return store_mart(spark, load_sources(spark, source_dir), base, fingerprint,
                      {"source_dir": source_dir, "static": static})


def store_mart(spark: SparkSession, src: dict[str, DataFrame], base: str, fingerprint: str = "",
               payload: dict | None = None, clean=None):
    """Build and publish a mart from source tables; returns the ``Mart``.

    ``clean`` may return the cleaned trades, if they are stored already.  Side outputs in
    the version folder, under ``_reports``: the source validation findings, rate rows no
    tier resolves, and rate rows whose rate does not fit.
    """
    from ..operators.integrity import validate_sources

    version = storage.new_version(base)
    work = version + "/_work"
    storage.write_table(validate_sources(src), version + "/_reports/validation")
    tables = build_dimensions(spark, src, version)
    fact = fact_trade(src, tables, work + "/sk_trade", clean() if clean else None)
    tables["fact_trade"] = _store(spark, fact,
                                  version + "/fact_trade", MART_SCHEMAS["fact_trade"],
                                  [FACT_PARTITION])
    counts = {name: tables[name].count() for name in MART_TABLES}
    storage.commit_version(spark, version, fingerprint, {"row_counts": counts, **(payload or {})})
    storage.delete_own(spark, work)
    return open_mart(spark, version)


def build_dimensions(spark: SparkSession, src: dict[str, DataFrame], version: str,
                     quotes: DataFrame | None = None) -> dict[str, DataFrame]:
    """Store the five dimensions (and the daily quotes) under ``version``; read back."""
    work = version + "/_work"
    reports = version + "/_reports"
    if quotes is None:
        quotes = _store(spark, fx.fx_quotes_from_json(src["fx_responses"]),
                        version + "/fx_quotes", None)
    schemas = MART_SCHEMAS
    tables: dict[str, DataFrame] = {}
    tables["dim_product"] = _store(
        spark, dim_product(src["products"], src["categories"], work + "/sk_product"),
        version + "/dim_product", schemas["dim_product"])
    tables["dim_transport"] = _store(spark, dim_transport(src["transports"]),
                                     version + "/dim_transport", schemas["dim_transport"])
    tables["dim_country"] = _store(spark, dim_country(src["countries"], src["blocs"]),
                                   version + "/dim_country", schemas["dim_country"])
    rate_rows = _store(spark, exchange_rate_candidates(src, quotes),
                       work + "/rate_rows", None)
    storage.write_table(rate_rows.filter(F.col("tier").isNull()), reports + "/unresolved_rates")
    storage.write_table(rate_rows.filter(~F.col("fits")), reports + "/rates_not_fitting")
    tables["dim_exchange_rate"] = _store(
        spark, dim_exchange_rate(rate_rows, work + "/sk_rate"),
        version + "/dim_exchange_rate", schemas["dim_exchange_rate"])
    tables["dim_date"] = _store(spark, dim_date(tables["dim_exchange_rate"], work + "/sk_date"),
                                version + "/dim_date", schemas["dim_date"])
    return tables


DIMENSIONS = MART_TABLES[:-1]  # the five dimension tables


def open_dimensions(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    return {n: storage.read_table(spark, f"{version}/{n}", MART_SCHEMAS[n]) for n in DIMENSIONS}


def open_mart(spark: SparkSession, version: str) -> Mart:
    """The stored tables of a version.

    An updated mart keeps the fact files of the versions before it: its manifest lists all
    parts of the fact, and the stored sets of trade keys that no longer count.
    """
    tables = {n: storage.read_table(spark, f"{version}/{n}", MART_SCHEMAS[n])
              .select(*MART_SCHEMAS[n].fieldNames()) for n in DIMENSIONS}
    parts = fact_parts(spark, version)
    fact = reduce(DataFrame.unionByName, [
        storage.read_table(spark, f"{path}/fact_trade", MART_SCHEMAS["fact_trade"])
        .select(*MART_SCHEMAS["fact_trade"].fieldNames()) for path in parts["stored"]])
    if parts["removed"]:
        removed = spark.read.schema("trade_sk bigint").parquet(*[f"{path}/removed_trades" for path in parts["removed"]])
        fact = fact.join(removed, "trade_sk", "left_anti")
    return Mart(path=version, **tables, fact_trade=fact)


_FACT_PARTS: dict[str, dict[str, list[str]]] = {}


def fact_parts(spark: SparkSession, version: str) -> dict[str, list[str]]:
    """The versions that hold the mart's stored fact rows, and those that hold removed keys."""
    if version not in _FACT_PARTS:  # a version never changes
        base = version.rsplit("/", 1)[0]
        named = storage.manifest(spark, version).get("fact_parts") or {"stored": [version.rsplit("/", 1)[1]], "removed": []}
        _FACT_PARTS[version] = {kind: [v if "/" in v else f"{base}/{v}" for v in names] for kind, names in named.items()}
    return _FACT_PARTS[version]


def part_names(spark: SparkSession, version: str, base: str) -> dict[str, list[str]]:
    """The fact parts of a version as a manifest under ``base`` lists them: those elsewhere by their whole path."""
    return {kind: [path.removeprefix(base.rstrip("/") + "/") for path in paths] for kind, paths in fact_parts(spark, version).items()}


_SESSION_MARTS: dict[tuple[str, str], str] = {}


def current_mart(spark: SparkSession, source_dir: str, rebuild_if_stale: bool = True) -> Mart:
    """The published mart of this source folder, built when there is none."""
    base = mart_base(spark, source_dir)
    fingerprint = source_fingerprint(spark, source_dir)
    cached = _SESSION_MARTS.get((base, fingerprint))
    if cached:
        return open_mart(spark, cached)
    found = storage.latest_version(spark, base, fingerprint)
    if found is None:
        if not rebuild_if_stale:
            raise FileNotFoundError(f"no published mart under {base}")
        mart = build_mart(spark, source_dir, base)
        path = mart.path
    else:
        path = found[0]
    _SESSION_MARTS[(base, fingerprint)] = path
    return open_mart(spark, path)


def mart_row_counts(spark: SparkSession, mart: Mart) -> DataFrame:
    """(table_name, row_count) of a stored mart, counted as read back."""
    rows = [(n, mart.table(n).count()) for n in MART_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_build_mart(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Build a new mart from scratch and return its row counts per table."""
    base = base or mart_base(spark, source_dir)
    mart = build_mart(spark, source_dir, base)
    _SESSION_MARTS[(base, source_fingerprint(spark, source_dir))] = mart.path
    return mart_row_counts(spark, mart)


def rebuild_mart_after_stop(spark: SparkSession, source_dir: str,
                            base: str | None = None) -> DataFrame:
    """Make sure one complete mart of the current input is published; return its counts.

    Output of an earlier stopped run is never committed, so it is ignored; a complete
    mart of the same input is reused, making a second run change nothing.
    """
    base = base or mart_base(spark, source_dir)
    fingerprint = source_fingerprint(spark, source_dir)
    found = storage.latest_version(spark, base, fingerprint)
    mart = open_mart(spark, found[0]) if found else build_mart(spark, source_dir, base)
    _SESSION_MARTS[(base, fingerprint)] = mart.path
    return mart_row_counts(spark, mart)
