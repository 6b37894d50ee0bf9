"""Every trade job on a small made-up trade history whose answers were worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tradestar import jobs
from tradestar.plans import mart as marts
from tradestar.plans import views
from tradestar.sources.specs import SOURCE_SPECS

BRAZIL, STATES, CHINA, GERMANY, FRANCE = "Brasil", "Estados Unidos", "China", "Alemanha", "França"
SOY, OIL, CARS, PULP, STEEL = "Soja", "Petróleo Bruto", "Automóveis", "Celulose", "Aço Laminado"
SEA, ROAD, AIR, RAIL = "Marítimo", "Rodoviário", "Aéreo", "Ferroviário"
EUROPE = "União Europeia"

# Date, from-currency, to-currency, stored rate, and the true codes and the reading that finds them.
RATES = [("2020-03-15", 1, 2, "4.50", "USD", "BRL", 4), ("2020-07-20", 3, 2, "5.20", "EUR", "BRL", 3), ("2020-10-05", 4, 1, "0.14", "CNY", "USD", 4),
         ("2021-02-10", 1, 2, "5.30", "USD", "BRL", 4), ("2021-06-18", 3, 2, "6.10", "EUR", "BRL", 3), ("2021-09-30", 4, 3, "0.13", "CNY", "EUR", 2),
         ("2022-01-25", 1, 2, "5.00", "USD", "BRL", 4), ("2022-08-14", 3, 1, "1.08", "EUR", "USD", 3), ("2023-04-12", 1, 3, "0.92", "USD", "EUR", 2),
         ("2023-11-22", 2, 1, "0.19", "BRL", "USD", 4)]
# Type, origin, destination, product, amount in millions, quantity, transport, rate.
TRADES = [(2, 1, 2, 1, "4.5", 12000, 1, 1), (1, 2, 1, 3, "7.8", 6000, 2, 1), (2, 3, 4, 5, "9.0", 3000, 3, 1), (1, 4, 5, 2, "5.6", 4000, 1, 1), (2, 5, 3, 4, "7.3", 5000, 2, 1),
          (2, 1, 3, 2, "8.0", 4000, 1, 4), (1, 2, 4, 5, "9.2", 5000, 3, 4), (2, 3, 5, 3, "11.0", 7000, 2, 4), (1, 4, 1, 1, "5.2", 3000, 4, 4), (2, 5, 2, 4, "7.6", 4000, 1, 4),
          (2, 1, 5, 3, "10.0", 6000, 2, 7), (1, 2, 3, 4, "8.5", 5000, 3, 7), (2, 3, 2, 1, "4.2", 2000, 4, 7), (1, 4, 1, 5, "9.6", 4000, 1, 7), (2, 5, 4, 2, "8.8", 4500, 3, 7),
          (2, 1, 4, 1, "6.2", 3100, 2, 9), (1, 2, 5, 3, "7.8", 4500, 3, 9), (2, 3, 1, 2, "8.9", 5000, 4, 9), (1, 4, 2, 4, "7.1", 3800, 1, 9), (2, 5, 3, 5, "9.7", 5500, 3, 9)]


def millions(value) -> Decimal:
    return Decimal(value) * 1_000_000


def history() -> dict[str, list[tuple]]:
    rates = [(n, date.fromisoformat(day), f, t, Decimal(rate)) for n, (day, f, t, rate, *_) in enumerate(RATES, 1)]
    # The provider quotes each stored rate plus 0.01, under the true codes.
    answers = [(date.fromisoformat(day), f, datetime.fromisoformat(day), json.dumps({"rates": {t: float(Decimal(rate) + Decimal("0.01"))}}))
               for day, _, _, rate, f, t, _ in RATES]
    named = lambda *names: list(enumerate(names, 1))
    return {
        "blocs": named("Mercosul", EUROPE, "NAFTA", "BRICS"),
        "categories": named("Commodities Agrícolas", "Energia", "Veículos e Máquinas", "Papel e Celulose", "Metalurgia"),
        "currencies": [(1, "Dólar Americano", "USA"), (2, "Real Brasileiro", "BRA"), (3, "Euro", "EUR"), (4, "Yuan Chinês", "CHN")],
        "trade_types": named("IMPORT", "EXPORT"),
        "transports": named(SEA, ROAD, AIR, RAIL),
        "countries": [(1, BRAZIL, "BRA", 1), (2, STATES, "USA", 3), (3, CHINA, "CHN", 4), (4, GERMANY, "DEU", 2), (5, FRANCE, "FRA", 2)],
        "products": [(1, SOY, 1, "12019000"), (2, OIL, 2, "27090010"), (3, CARS, 3, "87032390"), (4, PULP, 4, "47032100"), (5, STEEL, 5, "72083910")],
        "exchange_rates": rates,
        "trades": [(n, kind, o, d, p, millions(amount), q, by, rate) for n, (kind, o, d, p, amount, q, by, rate) in enumerate(TRADES, 1)],
        "country_currency": [("BRA", "BRL"), ("USA", "USD"), ("CHN", "CNY"), ("DEU", "EUR"), ("FRA", "EUR")],
        "fx_responses": answers,
    }


def write(spark, folder, tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SPECS[name].schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("history"), history())


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """The same history with one fault of each kind."""
    tables = history()
    tables["products"].append((6, "Milho", 9, "12019000.00"))              # no such category, code too long
    tables["countries"].append((6, "Brazil", "BRA", 1))                    # code of another country
    tables["exchange_rates"].append((11, date(2023, 12, 1), 1, 2, Decimal(1_000_000)))
    good = tables["trades"][0][1:]
    tables["trades"] += [(21, *good[:4], None, *good[5:]), (22, *good[:3], 77, *good[4:]), (23, *good[:4], Decimal(10**13), *good[5:]), tables["trades"][1]]
    return write(spark, tmp_path_factory.mktemp("faulty"), tables)


def rows(df, *columns):
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def upper(pairs):
    return {(name.upper(), *rest) for name, *rest in pairs}


EXPORTS = {(FRANCE, millions("33.4")), (CHINA, millions("33.1")), (BRAZIL, millions("28.7"))}
EXPORTED = {(SOY, 17100), (OIL, 13500), (CARS, 13000), (PULP, 9000), (STEEL, 8500)}
IMPORTED = {(CARS, 10500), (STEEL, 9000), (PULP, 8800), (OIL, 4000), (SOY, 3000)}
MODES = {(AIR, 6, Decimal(30)), (SEA, 6, Decimal(30)), (ROAD, 5, Decimal(25)), (RAIL, 3, Decimal(15))}
YEARS = {"EXPORT": dict(zip(range(2020, 2024), ("20.8", "26.6", "23.0", "24.8"))), "IMPORT": dict(zip(range(2020, 2024), ("13.4", "14.4", "18.1", "14.9")))}


def test_mart_tables(spark, source):
    assert rows(jobs.build_mart(spark, source)) == {("dim_product", 5), ("dim_transport", 4), ("dim_country", 5), ("dim_exchange_rate", 10), ("dim_date", 10), ("fact_trade", 20)}
    assert (1, 1, "SOJA", "12019000", "COMMODITIES AGRÍCOLAS") in rows(jobs.dim_product(spark, source))
    assert rows(jobs.dim_transport(spark, source)) == {(n, n, name.upper()) for n, name in enumerate((SEA, ROAD, AIR, RAIL), 1)}
    assert (5, 5, "FRANÇA", "FRA", "UNIÃO EUROPEIA") in rows(jobs.dim_country(spark, source))
    assert rows(jobs.dim_date(spark, source)) == {(n, d, d.year, d.month, d.day) for n, d in enumerate((date.fromisoformat(r[0]) for r in RATES), 1)}
    assert rows(jobs.dim_exchange_rate(spark, source), "rate_sk", "rate_id", "from_code", "to_code", "rate") == {
        (n, n, f, t, Decimal(rate) + Decimal("0.01")) for n, (_, _, _, rate, f, t, _) in enumerate(RATES, 1)}
    assert rows(jobs.fact_trade(spark, source)) == {(n, n, by, o, d, p, rate, rate, millions(amount), q, ("IMPORT", "EXPORT")[kind - 1])
                                                    for n, (kind, o, d, p, amount, q, by, rate) in enumerate(TRADES, 1)}
    assert rows(jobs.mart_reconciliation(spark, source), "trade_type", "source_count", "fact_count", "dropped") == {("EXPORT", 12, 12, 0), ("IMPORT", 8, 8, 0)}


def test_star_queries(spark, source):
    assert rows(jobs.exports_by_country(spark, source)) == upper(EXPORTS)
    assert [tuple(r) for r in jobs.top_exporters(spark, source).orderBy("rank").collect()] == [
        (1, "FRANÇA", millions("33.4")), (2, "CHINA", millions("33.1")), (3, "BRASIL", millions("28.7"))]
    assert rows(jobs.export_volume_by_product(spark, source)) == upper(EXPORTED)
    assert rows(jobs.import_volume_by_product(spark, source)) == upper(IMPORTED)
    blocs = rows(jobs.bloc_trade_over_time(spark, source))
    assert len(blocs) == 20 and ("MERCOSUL", "NAFTA", 2020, 3, 15, "EXPORT", millions("4.5")) in blocs
    partners = rows(jobs.trading_partners(spark, source))
    assert len(partners) == 18 and {("FRANÇA", "CHINA", millions(17), "EXPORT"), ("ALEMANHA", "BRASIL", millions("14.8"), "IMPORT")} <= partners
    totals = {(year, millions(total), kind) for kind, years in YEARS.items() for year, total in years.items()}
    assert rows(jobs.yearly_totals_by_type(spark, source)) == totals
    assert rows(jobs.fx_rates_with_daily_trade(spark, source), "year", "total_amount", "trade_type") == totals
    assert rows(jobs.transport_share(spark, source)) == upper(MODES)
    assert ("METALURGIA", "EXPORT", 2, 8500, millions("18.7")) in rows(jobs.trade_volume_by_category(spark, source))
    assert ("UNIÃO EUROPEIA", "BRICS", "EXPORT", 2, millions(17)) in rows(jobs.bloc_trade_matrix(spark, source))


def test_report_views(spark, source):
    mart = marts.current_mart(spark, source)
    assert rows(jobs.product_import_vs_export(spark, source)) == {(p.upper(), dict(IMPORTED)[p], n) for p, n in EXPORTED}
    assert rows(jobs.yearly_series(spark, source)) == {(f"{kind.capitalize()}ação", year, millions(total)) for kind, years in YEARS.items() for year, total in years.items()}
    series = rows(jobs.bloc_series(spark, source))
    assert len(series) == 12 and {name for name, *_ in series} == {"MERCOSUL", "BRICS", "UNIÃO EUROPEIA"}
    assert rows(views.partner_shares(mart, "FRANÇA", "EXPORT")) == {
        ("CHINA", millions(17), Decimal("50.90")), ("ALEMANHA", millions("8.8"), Decimal("26.35")), ("ESTADOS UNIDOS", millions("7.6"), Decimal("22.75"))}
    assert ("FRANÇA", "EXPORT", "CHINA", millions(17), Decimal("50.90")) in rows(jobs.partner_shares_all_origins(spark, source))
    days = [(date(2020, 3, 15), "4.51"), (date(2021, 2, 10), "5.31"), (date(2022, 1, 25), "5.01")]
    assert rows(jobs.fx_pair_series(spark, source)) == {(s, day, Decimal(rate)) for s in ("Exportação", "Importação") for day, rate in days}
    values = rows(jobs.filter_values(spark, source))
    assert {v for v in values if v[0] != "country"} == {("from_code", "USD", "USD"), ("to_code", "BRL", "BRL"), ("to_code", "EUR", "EUR")}
    assert {v[1] for v in values if v[0] == "country"} == {n.upper() for n in (BRAZIL, STATES, CHINA, GERMANY, FRANCE)}


def test_source_queries(spark, source):
    assert rows(jobs.source_exports_by_country(spark, source)) == EXPORTS | {(GERMANY, Decimal(0)), (STATES, Decimal(0))}
    assert rows(jobs.source_totals_by_origin_all_types(spark, source)) == EXPORTS | {(GERMANY, millions("27.5")), (STATES, millions("33.3"))}
    assert rows(jobs.source_export_volume_by_product(spark, source)) == EXPORTED
    assert rows(jobs.source_import_volume_by_product(spark, source)) == IMPORTED
    assert rows(jobs.source_bloc_totals(spark, source)) == {(EUROPE, millions("60.9")), ("NAFTA", millions("33.3")), ("BRICS", millions("33.1")), ("Mercosul", millions("28.7"))}
    partners = rows(jobs.source_trading_partners(spark, source))
    assert len(partners) == 18 and {(FRANCE, CHINA, millions(17)), (GERMANY, BRAZIL, millions("14.8"))} <= partners
    assert rows(jobs.source_transport_share(spark, source)) == MODES
    assert rows(jobs.source_exports_by_year(spark, source)) == {(year, millions(total)) for year, total in YEARS["EXPORT"].items()}
    assert rows(jobs.source_imports_by_year(spark, source)) == {(year, millions(total)) for year, total in YEARS["IMPORT"].items()}


def test_impact_of_rate_changes(spark, source):
    exports = {r.trade_id: r.impact for r in jobs.fx_impact_exports(spark, source).collect()}
    imports = {r.trade_id: r.impact for r in jobs.fx_impact_imports(spark, source).collect()}
    assert (len(exports), len(imports)) == (12, 8)
    assert {n: v for n, v in exports.items() if v} == {6: 3200, 8: 5600, 10: 3200, 11: -1800, 13: -600, 15: -1350}
    assert {n: v for n, v in imports.items() if v} == {7: 4000, 9: 2400, 12: -1500, 14: -1200}


def test_rates_are_found_by_the_first_reading_that_has_a_quote(spark, source):
    assert rows(jobs.fx_resolve_fallback(spark, source), "id", "from_code", "to_code", "tier") == {(n, f, t, tier) for n, (*_, f, t, tier) in enumerate(RATES, 1)}
    assert rows(jobs.country_to_currency(spark, source)) == {(1, "BRA", "BRL"), (2, "USA", "USD"), (3, "CHN", "CNY"), (4, "DEU", "EUR"), (5, "FRA", "EUR")}


def test_deleting_a_bloc_takes_its_country_and_trades(spark, source):
    assert rows(jobs.cascade_delete(spark, source, "blocs", [1])) == {("blocs", 1, 1), ("countries", 1, 1)} | {("trades", n, 1) for n in (1, 2, 6, 9, 11, 14, 16, 18)}


def test_no_findings_in_clean_tables(spark, source):
    for check in (jobs.check_not_null, jobs.check_unique, jobs.check_foreign_keys, jobs.check_type_limits, jobs.validate_sources):
        assert rows(check(spark, source)) == set(), check.__name__


def test_each_fault_is_found(spark, faulty):
    assert rows(jobs.check_not_null(spark, faulty)) == {(21, "amount", 1)}
    assert rows(jobs.check_unique(spark, faulty)) == {("countries", "iso_code", "BRA", 2), ("trades", "id", "2", 2)}
    assert rows(jobs.check_foreign_keys(spark, faulty)) == {("products.category_id", "categories.id", 9, 1), ("trades.product_id", "products.id", 77, 1)}
    assert rows(jobs.check_type_limits(spark, faulty)) == {("products", "tariff_code", 6, "12019000.00"), ("exchange_rates", "rate", 11, "1000000.0000"),
                                                           ("trades", "amount", 23, "10000000000000.00")}
    assert rows(jobs.validate_sources(spark, faulty)) == {
        ("trades", "amount", "not_null", 1), ("countries", "iso_code", "unique", 2), ("trades", "id", "unique", 2), ("products", "category_id", "foreign_key", 1),
        ("trades", "product_id", "foreign_key", 1), ("products", "tariff_code", "type_limit", 1), ("exchange_rates", "rate", "type_limit", 1), ("trades", "amount", "type_limit", 1)}


def test_loading_keeps_rows_that_fit(spark, faulty):
    typed = jobs.typed_table_load(spark, faulty)
    assert typed.schema["amount"].dataType.simpleString() == "decimal(15,2)"
    assert sorted(r.id for r in typed.collect()) == sorted([*range(1, 21), 2, 22])
    assert jobs.source_scan(spark, faulty).count() == 24
    assert rows(jobs.quarantine_bad_trades(spark, faulty).where("status = 'rejected'"), "id", "reason") == {(21, "null_column"), (22, "bad_reference"), (23, "amount_limit")}
