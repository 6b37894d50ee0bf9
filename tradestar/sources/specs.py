"""Declared schemas and rules of the source and mart tables.

Each source table has two shapes: the *stored* schema of the extract (what the readers
expect, wider than declared where the extract is wider) and the *declared* rules of the
original database: required columns, unique keys, foreign keys and type limits.  The
integrity operators check the stored data against the declared rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    cascade: bool = True  # ON DELETE CASCADE; False means the delete is refused


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    max_lengths: dict = field(default_factory=dict)  # column -> max characters
    max_abs: dict = field(default_factory=dict)  # column -> exclusive bound on |value|

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Stored (extract) schemas of the source tables.
SOURCE_SPECS: dict[str, TableSpec] = {
    "blocs": TableSpec(
        "blocs", _schema(("id", LONG), ("name", STR)), ("id", "name"),
        (("id",),), {"name": 100},
    ),
    "categories": TableSpec(
        "categories", _schema(("id", LONG), ("name", STR)), ("id", "name"),
        (("id",),), {"name": 255},
    ),
    "currencies": TableSpec(
        "currencies", _schema(("id", LONG), ("name", STR), ("code", STR)),
        ("id", "name", "code"), (("id",),), {"name": 255, "code": 10},
    ),
    "trade_types": TableSpec(
        "trade_types", _schema(("id", LONG), ("name", STR)), ("id", "name"),
        (("id",),), {"name": 10},
    ),
    "transports": TableSpec(
        "transports", _schema(("id", LONG), ("name", STR)), ("id", "name"),
        (("id",),), {"name": 50},
    ),
    "countries": TableSpec(
        "countries",
        _schema(("id", LONG), ("name", STR), ("iso_code", STR), ("bloc_id", LONG)),
        ("id", "name", "iso_code", "bloc_id"),
        (("id",), ("iso_code",)), {"name": 100, "iso_code": 3},
    ),
    "products": TableSpec(
        "products",
        _schema(("id", LONG), ("name", STR), ("category_id", LONG), ("tariff_code", STR)),
        ("id", "name", "category_id", "tariff_code"),
        (("id",), ("tariff_code",)), {"name": 255, "tariff_code": 10},
    ),
    "exchange_rates": TableSpec(
        "exchange_rates",
        _schema(("id", LONG), ("rate_date", DATE), ("from_currency_id", LONG),
                ("to_currency_id", LONG), ("rate", T.DecimalType(14, 4))),
        ("id", "rate_date", "from_currency_id", "to_currency_id", "rate"),
        (("id",), ("rate_date", "from_currency_id", "to_currency_id")),
        {}, {"rate": 10**6},
    ),
    "trades": TableSpec(
        "trades",
        _schema(("id", LONG), ("type_id", LONG), ("origin_id", LONG),
                ("destination_id", LONG), ("product_id", LONG),
                ("amount", T.DecimalType(18, 2)), ("quantity", INT),
                ("transport_id", LONG), ("rate_id", LONG)),
        ("id", "type_id", "origin_id", "destination_id", "product_id", "amount",
         "quantity", "transport_id", "rate_id"),
        (("id",),), {}, {"amount": 10**13},
    ),
    # Enrichment inputs: a country-to-currency list and raw rate-provider responses.
    "country_currency": TableSpec(
        "country_currency", _schema(("iso_code", STR), ("currency_code", STR)),
        ("iso_code", "currency_code"), (("iso_code",),),
    ),
    "fx_responses": TableSpec(
        "fx_responses",
        _schema(("quote_date", DATE), ("from_code", STR),
                ("fetched_at", T.TimestampNTZType()), ("body", STR)),
        ("quote_date", "from_code", "fetched_at", "body"),
    ),
}

# The nine tables of the normalized schema, in declaration order.
NORMALIZED_TABLES = ("blocs", "categories", "currencies", "trade_types", "transports",
                     "countries", "products", "exchange_rates", "trades")

# The declared foreign keys of the normalized schema.  Every key cascades on delete
# except products.category_id, which blocks the delete of a category still in use.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("countries", "bloc_id", "blocs"),
    ForeignKey("products", "category_id", "categories", cascade=False),
    ForeignKey("exchange_rates", "from_currency_id", "currencies"),
    ForeignKey("exchange_rates", "to_currency_id", "currencies"),
    ForeignKey("trades", "type_id", "trade_types"),
    ForeignKey("trades", "origin_id", "countries"),
    ForeignKey("trades", "destination_id", "countries"),
    ForeignKey("trades", "product_id", "products"),
    ForeignKey("trades", "transport_id", "transports"),
    ForeignKey("trades", "rate_id", "exchange_rates"),
)

TRADE_COLUMNS = SOURCE_SPECS["trades"].columns
TRADE_VALUE_COLUMNS = [c for c in TRADE_COLUMNS if c != "id"]

# Declared types of the monetary columns.
AMOUNT_TYPE = T.DecimalType(15, 2)
RATE_TYPE = T.DecimalType(10, 4)
QUOTE_TYPE = T.DecimalType(18, 8)
AMOUNT_LIMIT = 10**13  # |amount| must stay below this to fit numeric(15,2)
RATE_LIMIT = 10**6  # |rate| must stay below this to fit numeric(10,4)

# Mart tables, primary key first.
MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_product": _schema(("product_sk", LONG), ("product_id", LONG), ("product", STR),
                           ("tariff_code", STR), ("category", STR)),
    "dim_transport": _schema(("transport_sk", LONG), ("transport_id", LONG),
                             ("transport", STR)),
    "dim_country": _schema(("country_sk", LONG), ("country_id", LONG), ("country", STR),
                           ("iso_code", STR), ("bloc", STR)),
    "dim_exchange_rate": _schema(("rate_sk", LONG), ("rate_id", LONG), ("rate_date", DATE),
                                 ("from_name", STR), ("from_code", STR), ("to_name", STR),
                                 ("to_code", STR), ("rate", RATE_TYPE)),
    "dim_date": _schema(("date_sk", LONG), ("full_date", DATE), ("year", INT),
                        ("month", INT), ("day", INT)),
    "fact_trade": _schema(("trade_sk", LONG), ("trade_id", LONG), ("transport_sk", LONG),
                          ("origin_sk", LONG), ("destination_sk", LONG),
                          ("product_sk", LONG), ("date_sk", LONG), ("rate_sk", LONG),
                          ("amount", AMOUNT_TYPE), ("quantity", INT),
                          ("trade_type", STR)),
}

# Dimensions first: the fact's foreign keys require them to be stored before it.
MART_TABLES = ("dim_product", "dim_transport", "dim_country", "dim_exchange_rate",
               "dim_date", "fact_trade")

# Required columns of the mart (the others may be NULL).
MART_REQUIRED: dict[str, tuple[str, ...]] = {
    "dim_product": ("product_sk", "product_id"),
    "dim_transport": ("transport_sk", "transport_id", "transport"),
    "dim_country": ("country_sk", "country_id"),
    "dim_exchange_rate": tuple(MART_SCHEMAS["dim_exchange_rate"].fieldNames()),
    "dim_date": ("date_sk", "full_date"),
    "fact_trade": tuple(c for c in MART_SCHEMAS["fact_trade"].fieldNames()
                        if c != "trade_type"),
}

# Fact surrogate keys and the dimension each points to.
FACT_DIMENSION_KEYS = (
    ("transport_sk", "dim_transport"),
    ("origin_sk", "dim_country"),
    ("destination_sk", "dim_country"),
    ("product_sk", "dim_product"),
    ("date_sk", "dim_date"),
    ("rate_sk", "dim_exchange_rate"),
)
