"""Cleaning of raw trades: re-ingested repeats, conflicting ids, rule checks.

Raw trades may repeat exactly (re-ingested rows) and an id may carry rows that differ.
All cleaning starts by bringing the rows of an id together, once: most ids have a single row,
so there is little to combine before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import all_true, any_true
from ..sources.specs import AMOUNT_LIMIT, TRADE_COLUMNS
from .keys import lookup

REASONS = ("conflicting_id", "null_column", "bad_reference", "amount_limit")
# Trade reference columns and the table whose id each must name.
TRADE_REFERENCES = (("type_id", "trade_types"), ("origin_id", "countries"),
                    ("destination_id", "countries"), ("product_id", "products"),
                    ("transport_id", "transports"), ("rate_id", "exchange_rates"))


def distinct_trades(trades: DataFrame, by_id_range: bool = False) -> DataFrame:
    """Every distinct trade row once, with ``conflict`` telling if its id carries differing rows.

    NULL equals NULL.  The rows travel once, as they are, and one sort brings equal rows and
    then equal ids together.  ``by_id_range`` deals them out by ranges of ids, so that numbering
    them by id afterwards moves nothing.
    """
    equal = Window.partitionBy(*TRADE_COLUMNS).orderBy("id")
    trades = trades.select(*TRADE_COLUMNS)
    together = trades.repartitionByRange("id") if by_id_range else trades.repartition("id")
    rows = together.withColumn("_copy", F.row_number().over(equal)).filter("_copy = 1").drop("_copy")
    return rows.withColumn("conflict", F.count(F.lit(1)).over(Window.partitionBy("id")) > 1)


def dedupe_trades(trades: DataFrame, by_id_range: bool = False) -> DataFrame:
    """Each id whose rows are all identical, once; ids with differing rows left out."""
    return distinct_trades(trades, by_id_range).filter(~F.col("conflict")).select(*TRADE_COLUMNS)


def conflicting_trades(trades: DataFrame) -> DataFrame:
    """The distinct rows of every id that carries differing rows."""
    return distinct_trades(trades).filter("conflict").select(*TRADE_COLUMNS)


def any_null(cols) -> Column:
    return any_true([F.col(c).isNull() for c in cols])


def with_reference_flags(trades: DataFrame, parents: dict[str, DataFrame],
                         references=TRADE_REFERENCES) -> DataFrame:
    """Add ``<column>_ok``: the value names an existing id of its parent table.

    Parent ids are unique, so the left joins never multiply rows, and the trades only move
    for parents that are too large for a ``lookup``.
    """
    found = {parent: lookup(parents[parent].select(F.col("id").alias("_pid")).distinct(), parents[parent])
             for parent in {parent for _, parent in references}}
    out = trades
    for col, parent in references:
        out = (out.join(found[parent], F.col(col) == F.col("_pid"), "left")
               .withColumn(col + "_ok", F.col("_pid").isNotNull()).drop("_pid"))
    return out


def classify_trades(rows: DataFrame, parents: dict[str, DataFrame], kept=()) -> DataFrame:
    """Add ``status`` and ``reason`` (the first failed rule) to distinct trade rows.

    ``rows`` carries the nine trade columns and ``conflict``; ``kept`` names further columns to
    return.  Rules in order: conflicting_id, null_column, bad_reference, amount_limit.
    """
    flagged = with_reference_flags(rows, parents)
    refs_ok = all_true([F.col(c + "_ok") for c, _ in TRADE_REFERENCES])
    reason = (F.when(F.col("conflict"), "conflicting_id")
              .when(any_null(TRADE_COLUMNS), "null_column")
              .when(~refs_ok, "bad_reference")
              .when(F.abs(F.col("amount")) >= AMOUNT_LIMIT, "amount_limit"))
    return flagged.select(
        *TRADE_COLUMNS, *kept,
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"))


def quarantine_bad_trades(trades: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw trade row with ``status`` and first failed ``reason``."""
    return classify_trades(distinct_trades(trades), parents)


def typed_trades(trades: DataFrame, trade_types: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Distinct rows of non-conflicting ids, no NULL column, |amount| under the declared limit, with their upper-cased type name.

    ``clean`` may pass the already cleaned trades (``dedupe_trades`` of ``trades``).
    """
    clean = dedupe_trades(trades) if clean is None else clean
    ok = ~any_null(TRADE_COLUMNS) & (F.abs(F.col("amount")) < AMOUNT_LIMIT)
    types = trade_types.select(F.col("id").alias("type_id"),
                               F.upper("name").alias("trade_type"))
    return clean.filter(ok).join(types, "type_id", "inner")


def fact_candidates(trades: DataFrame, trade_types: DataFrame,
                    exchange_rates: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Trades that may enter the fact: ``typed_trades`` with an existing rate row."""
    rates = exchange_rates.select(F.col("id").alias("rate_id")).distinct()
    return typed_trades(trades, trade_types, clean).join(lookup(rates, exchange_rates), "rate_id", "left_semi")
