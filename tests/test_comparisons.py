"""Drill-down, conversion, comparison and lateness queries on a few made-up rows, worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tradestar.plans import lateness
from tradestar.plans.mart import Mart
from tradestar.sources.specs import MART_SCHEMAS, SOURCE_SPECS

D = Decimal
DAYS = [date(2020, 3, 2), date(2021, 3, 1)]


@pytest.fixture(scope="module")
def mart(spark):
    rows = {
        "dim_product": [(1, 10, "SOY", "1201.90.00", "FOOD"), (2, 20, "CORN", "12010000", "FOOD"), (3, 30, "STEEL", " 7201000", "METAL")],
        "dim_transport": [(1, 1, "SEA")],
        "dim_country": [(1, 1, "BRAZIL", "BRA", "MERCOSUR"), (2, 2, "CHINA", "CHN", "RCEP")],
        "dim_exchange_rate": [(1, 1, DAYS[0], "REAL", "BRL", "EURO", "EUR", D("0.2")), (2, 2, DAYS[1], "DOLLAR", "USA", "EURO", "EUR", D("0.9"))],
        "dim_date": [(n, d, d.year, d.month, d.day) for n, d in enumerate(DAYS, 1)],
        # key, id, transport, origin, destination, product, date, rate, amount, quantity, type
        "fact_trade": [(1, 1, 1, 1, 2, 1, 1, 1, D("100.01"), 5, "EXPORT"), (2, 2, 1, 1, 2, 2, 1, 1, D("50.00"), 1, "EXPORT"), (3, 3, 1, 2, 1, 3, 1, 1, D("50.00"), 2, "EXPORT"),
                       (4, 4, 1, 2, 1, 3, 2, 2, D("7.00"), 4, "IMPORT"), (5, 5, 1, 1, 1, 3, 1, 1, D("-50.00"), 0, "OTHER")],
    }
    return Mart(path="", **{name: spark.createDataFrame(r, MART_SCHEMAS[name]) for name, r in rows.items()})


@pytest.mark.parametrize("ranges", [1, 5])
def test_late_trades_are_judged_by_all_smaller_ids(spark, scratch, ranges):
    # Dates by id: day 10, 4, 10, 9, next year, 8.  Late: 2 (6 days), 4 (1 day), 6 (360 days).
    days = [date(2020, 1, 10), date(2020, 1, 4), date(2020, 1, 10), date(2020, 1, 9), date(2021, 1, 2), date(2020, 1, 8)]
    rates = spark.createDataFrame([(n, d, 1, 2, D(1)) for n, d in enumerate(days, 1)], SOURCE_SPECS["exchange_rates"].schema)
    trades = spark.createDataFrame([(n, n) for n in (6, 3, 1, 5, 2, 4)] + [(7, None), (8, 99)], "id long, rate_id long").repartition(ranges)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = {tuple(r) for r in lateness.late_trade_share(trades, rates, f"{scratch}/dated").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {(2020, 5, 3, D("60.00"), D("122.33"), 360), (2021, 1, 0, D(0), None, None)}
