"""Operators on small rows built here, including odd rows the data may hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradestar.functions.numeric import percent_half_up
from tradestar.functions.text import capitalized, uppercase_columns, word_title
from tradestar.operators import cleaning, fx, integrity
from tradestar.operators.keys import dimension_key_lookup, small_surrogate_key, surrogate_key
from tradestar.sources.specs import SOURCE_SPECS
from tradestar.sources.writers import BatchDoesNotFit, append_rows

D = dt.date
TRADE_SCHEMA = SOURCE_SPECS["trades"].schema


def _trade(i, t=1, o=1, d=2, p=1, a="10.00", q=5, m=1, r=1):
    return (i, t, o, d, p, None if a is None else Decimal(a), q, m, r)


# ---------------------------------------------------------------- surrogate keys

@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_key_is_gap_free_however_split(spark, tmp_path, parts):
    ids = [5, 900, 17, 3, 10**12, 44, 45, 46, 2, 8_000_000_001]
    df = spark.createDataFrame([(i, f"x{i}") for i in ids], "k long, v string").repartition(parts)
    got = surrogate_key(df, "k", "k_sk", str(tmp_path / f"sk{parts}"))
    rows = sorted((r.k, r.k_sk, r.v) for r in got.collect())
    assert rows == [(k, n, f"x{k}") for n, k in enumerate(sorted(ids), 1)]


def test_surrogate_key_distinct_values_and_empty_input(spark, tmp_path):
    df = spark.createDataFrame([(3,), (1,), (3,), (2,), (1,)], "id long").repartition(4)
    got = surrogate_key(df, "id", "id_sk", str(tmp_path / "a"), distinct=True)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1), (2, 2), (3, 3)]
    empty = spark.createDataFrame([], "id long")
    assert surrogate_key(empty, "id", "id_sk", str(tmp_path / "b")).count() == 0


def test_small_path_equals_distributed_path(spark, tmp_path):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(5)
    small = small_surrogate_key(df, "k", "sk")
    big = surrogate_key(df, "k", "sk", str(tmp_path / "big"))
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))


def test_dimension_key_lookup_drops_unmatched_and_renames(spark):
    fact = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id long, origin_id long")
    dim = spark.createDataFrame([(10, 1), (11, 2)], "country_id long, country_sk long")
    got = dimension_key_lookup(fact, dim, "origin_id", "country_id", "country_sk", "origin_sk")
    assert got.columns == ["id", "origin_sk"]
    assert [tuple(r) for r in got.collect()] == [(1, 1)]


# ---------------------------------------------------------------- text and numbers

def test_uppercase_keeps_accents_blanks_and_null(spark):
    df = spark.createDataFrame([(1, " côte d’ivoire ", None)], "id long, name string, c string")
    row = uppercase_columns(uppercase_columns(df, ["name", "c"]), ["name", "c"]).first()
    assert (row.name, row.c) == (" CÔTE D’IVOIRE ", None)


def test_labels(spark):
    row = spark.createDataFrame([("EXPORT", "GUINEA-BISSAU  SÃO TOMÉ")], "t string, c string") \
        .select(capitalized(F.col("t")).alias("a"), word_title(F.col("c")).alias("b")).first()
    assert row.a == "Export" and row.b == "Guinea-bissau  São Tomé"


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (0, 5), (1, 0)], "n long, t long")
    got = [r.p for r in df.select(percent_half_up(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [Decimal("3.13"), Decimal("12.50"), Decimal("66.67"), Decimal("0.00"), None]
    money = spark.createDataFrame([(Decimal("17.00"), Decimal("33.40"))], "a decimal(25,2), t decimal(25,2)")
    assert money.select(percent_half_up(F.col("a"), F.col("t"), 2)).first()[0] == Decimal("50.90")


# ---------------------------------------------------------------- cleaning

def test_dedupe_drops_repeats_and_conflicting_ids(spark):
    rows = [_trade(1), _trade(1), _trade(2, a=None), _trade(2, a=None), _trade(3),
            _trade(3, a="11.00"), _trade(4, q=None), _trade(4, q=7)]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    clean = cleaning.dedupe_trades(trades)
    assert sorted(r.id for r in clean.collect()) == [1, 2]
    again = cleaning.dedupe_trades(clean)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
    conflicts = cleaning.conflicting_trades(trades)
    assert {(r.id, r.amount, r.quantity) for r in conflicts.collect()} == {
        (3, Decimal("10.00"), 5), (3, Decimal("11.00"), 5), (4, Decimal("10.00"), None),
        (4, Decimal("10.00"), 7)}


def test_quarantine_reason_order(spark):
    parents = {
        "trade_types": spark.createDataFrame([(1, "IMPORT")], "id long, name string"),
        "countries": spark.createDataFrame([(1, "A", "AAA", 1), (2, "B", "BBB", 1)],
                                           SOURCE_SPECS["countries"].schema),
        "products": spark.createDataFrame([(1, "p", 1, "1")], SOURCE_SPECS["products"].schema),
        "transports": spark.createDataFrame([(1, "sea")], "id long, name string"),
        "exchange_rates": spark.createDataFrame([(1, D(2020, 1, 1), 1, 2, Decimal("1.0"))],
                                                SOURCE_SPECS["exchange_rates"].schema),
    }
    rows = [_trade(1), _trade(2, a=None), _trade(3, o=999), _trade(4, a="10000000000000.00"),
            _trade(5, a=None, o=999), _trade(6), _trade(6, q=9)]
    got = cleaning.quarantine_bad_trades(spark.createDataFrame(rows, TRADE_SCHEMA), parents)
    status = sorted((r.id, r.status, r.reason) for r in got.collect())
    assert status == [(1, "accepted", None), (2, "rejected", "null_column"),
                      (3, "rejected", "bad_reference"), (4, "rejected", "amount_limit"),
                      (5, "rejected", "null_column"), (6, "rejected", "conflicting_id"),
                      (6, "rejected", "conflicting_id")]


# ---------------------------------------------------------------- exchange rates

def _responses(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SPECS["fx_responses"].schema)


def test_quotes_from_json_skip_bad_bodies_and_keep_latest(spark):
    t = dt.datetime
    # Made-up provider answers for the test, including broken and corrected ones.
    rows = [
        (D(2021, 1, 4), "USD", t(2021, 1, 4, 16), '{"rates":{"BRL":5.1,"EUR":0,"JPY":"n/a"}}'),
        (D(2021, 1, 4), "USD", t(2021, 3, 1, 9), '{"rates":{"BRL":5.2}}'),
        (D(2021, 1, 4), "USD", t(2021, 3, 1, 9), '{"rates":{"BRL":5.15}}'),
        (D(2021, 1, 5), "USD", t(2021, 1, 5, 16), '{"rates":{"BRL":'),
        (D(2021, 1, 6), "USD", t(2021, 1, 6, 16), '{"message":"not found"}'),
        (D(2021, 1, 7), "USD", t(2021, 1, 7, 16), '{"rates":{"CAD":1.123456785}}'),
    ]
    got = sorted(tuple(r) for r in fx.fx_quotes_from_json(_responses(spark, rows)).collect())
    assert got == [(D(2021, 1, 4), "USD", "BRL", Decimal("5.20000000")),
                   (D(2021, 1, 7), "USD", "CAD", Decimal("1.12345679"))]


def test_rate_lookup_weekend_age_limit_and_later_quote(spark):
    quotes = spark.createDataFrame(
        [(D(2021, 1, 1), "USD", "BRL", Decimal("5.0")), (D(2021, 1, 20), "USD", "BRL",
                                                         Decimal("6.0"))],
        "quote_date date, from_code string, to_code string, rate decimal(18,8)")
    rows = spark.createDataFrame(
        [(1, D(2021, 1, 3), "USD", "BRL"), (2, D(2021, 1, 8), "USD", "BRL"),
         (3, D(2021, 1, 9), "USD", "BRL"), (4, D(2020, 12, 31), "USD", "BRL"),
         (5, D(2021, 1, 3), "", "BRL"), (6, D(2021, 1, 3), "BRL", "USD")],
        "id long, rate_date date, from_code string, to_code string")
    got = {r.id: r.quote for r in fx.fx_rate_lookup(rows, quotes).collect()}
    assert got == {1: Decimal("5.0"), 2: Decimal("5.0"), 3: None, 4: None, 5: None, 6: None}


def test_resolution_tiers_and_miss(spark):
    quotes = spark.createDataFrame(
        [(D(2021, 1, 4), "USD", "BRL", Decimal("5.0")), (D(2021, 1, 4), "EUR", "BRL",
                                                         Decimal("6.0")),
         (D(2021, 1, 4), "CNY", "EUR", Decimal("0.1"))],
        "quote_date date, from_code string, to_code string, rate decimal(18,8)")
    cc = spark.createDataFrame([("USA", "USD"), ("BRA", "BRL"), ("CHN", "CNY"), ("DEU", "EUR")],
                               "iso_code string, currency_code string")
    rows = spark.createDataFrame(
        [(1, D(2021, 1, 4), "USD", "BRL"), (2, D(2021, 1, 4), "CHN", "EUR"),
         (3, D(2021, 1, 4), "EUR", "BRA"), (4, D(2021, 1, 4), "USA", "BRA"),
         (5, D(2021, 1, 4), "EUR", "XQZ"), (6, D(2021, 1, 4), "USD", "USA")],
        "id long, rate_date date, from_code string, to_code string")
    got = {r.id: (r.tier, r.resolved_from_code, r.resolved_to_code, r.resolved_rate)
           for r in fx.fx_resolve_fallback(rows, quotes, cc).collect()}
    assert got[1] == (1, "USD", "BRL", Decimal("5.0"))
    assert got[2] == (2, "CNY", "EUR", Decimal("0.1"))
    assert got[3] == (3, "EUR", "BRL", Decimal("6.0"))
    assert got[4] == (4, "USD", "BRL", Decimal("5.0"))
    assert got[5] == (None, None, None, None)
    assert got[6][0] is None and got[6][1:3] == (None, "USD")


def test_rate_changes_split_by_month_match_plain_lag(spark):
    rows = [(i, D(2020, 1, 1) + dt.timedelta(days=13 * i), 1 + i % 2, 2, Decimal(i) / 7)
            for i in range(1, 60)]
    rows.append((100, D(2020, 1, 14), 2, 2, Decimal("9.5")))
    rates = spark.createDataFrame(rows, SOURCE_SPECS["exchange_rates"].schema) \
        .withColumn("rate", F.round("rate", 4).cast("decimal(14,4)"))
    w = Window.partitionBy("from_currency_id", "to_currency_id").orderBy("rate_date", "id")
    plain = rates.select("id", F.coalesce(F.lag("rate").over(w), F.col("rate")).alias("p"))
    got = {r.id: r.previous_rate for r in fx.fx_rate_changes(rates).collect()}
    assert got == {r.id: r.p for r in plain.collect()}


# ---------------------------------------------------------------- integrity and writes

def _tables(spark):
    s = SOURCE_SPECS
    return {
        "blocs": spark.createDataFrame([(1, "a"), (2, "b")], s["blocs"].schema),
        "categories": spark.createDataFrame([(1, "c")], s["categories"].schema),
        "currencies": spark.createDataFrame([(1, "d", "USA")], s["currencies"].schema),
        "trade_types": spark.createDataFrame([(1, "IMPORT")], s["trade_types"].schema),
        "transports": spark.createDataFrame([(1, "sea")], s["transports"].schema),
        "countries": spark.createDataFrame([(1, "x", "XXX", 1), (2, "y", "YYY", 2),
                                            (3, "z", "ZZZ", 1)], s["countries"].schema),
        "products": spark.createDataFrame([(1, "p", 1, "1")], s["products"].schema),
        "exchange_rates": spark.createDataFrame([(1, D(2020, 1, 1), 1, 1, Decimal("1.0"))],
                                                s["exchange_rates"].schema),
        "trades": spark.createDataFrame([_trade(1, o=1, d=2), _trade(1, o=1, d=2),
                                         _trade(2, o=2, d=3), _trade(3, o=2, d=2)],
                                        TRADE_SCHEMA),
    }


def test_cascade_delete_follows_keys_and_counts_repeats(spark):
    removed, remaining = integrity.cascade_delete(_tables(spark), "blocs",
                                                  spark.createDataFrame([(1,)], "id long"))
    got = sorted(tuple(r) for r in removed.collect())
    assert got == [("blocs", 1, 1), ("countries", 1, 1), ("countries", 3, 1),
                   ("trades", 1, 2), ("trades", 2, 1)]
    assert [r.id for r in remaining["trades"].collect()] == [3]
    assert remaining["products"].count() == 1


def test_cascade_delete_refuses_category_in_use(spark):
    with pytest.raises(integrity.DeleteRefused):
        integrity.cascade_delete(_tables(spark), "categories",
                                 spark.createDataFrame([(1,)], "id long"))


def test_append_keeps_rows_and_refuses_batch_that_does_not_fit(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(path)
    append_rows(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    bad = spark.createDataFrame([(Decimal("1e30"), "c")], "k decimal(38,0), v string")
    with pytest.raises(BatchDoesNotFit):
        append_rows(spark, path, bad)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [
        (1, "a"), (1, "a"), (2, "b")]


@pytest.mark.parametrize("column, value", [("whole", "2.9"), ("money", "1.239")])
def test_append_refuses_values_it_would_change(spark, tmp_path, column, value):
    path = str(tmp_path / "stored")
    spark.sql("select 1 as whole, cast(1.25 as decimal(10,2)) as money").write.parquet(path)
    batch = spark.sql("select 2 as whole, 3.50 as money").withColumn(column, F.expr(value))
    with pytest.raises(BatchDoesNotFit):
        append_rows(spark, path, batch)
    assert spark.read.parquet(path).count() == 1


def test_quotes_need_valid_json_and_real_numbers(spark):
    # Made-up provider answers; only the first and the last are valid JSON.
    bodies = ['{"rates":{"AAA":5.1,"BBB":"5.1","CCC":0,"DDD":0.000000001,"EEE":null}}',
              "{'rates':{'FFF':5.1}}", '{"rates":{"GGG":5.1}} more', '{"rates":{"HHH":5.1}}] more',
              '{"rates":{"III":5.1', '{"rates":7}', "", None, ' {"rates":{"JJJ":2}} ']
    rows = [(D(2024, 1, 2), "USD", dt.datetime(2024, 1, 2, i), body) for i, body in enumerate(bodies)]
    got = fx.fx_quotes_from_json(_responses(spark, rows)).collect()
    assert {r.to_code: r.rate for r in got} == {"AAA": Decimal("5.1"), "DDD": Decimal(0), "JJJ": Decimal(2)}


def test_title_starts_at_the_first_letter(spark):
    df = spark.createDataFrame([("COCOS (KEELING) ISLANDS",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(word_title(F.col("c"))).collect()] == ["Cocos (Keeling) Islands", "", None]
