"""Exchange rates: provider quotes, country-to-currency repair and rate resolution.

The stored rate rows name their currencies by a code that is a currency code (``EUR``) or
a country code standing in for one (``USA``).  Resolution looks up provider quotes for the
row's date and ordered pair, trying four readings of the two codes, country codes
repaired to their currency through ``country_currency``.  Everything is joins:

* quotes come from stored provider responses (``fx_quotes_from_json``);
* a quote covers its own date and the following days, up to ``max_age_days`` and never
  past the pair's next quote, so the as-of lookup becomes an equi-join on
  (date, from, to) (``spread_quotes``);
* each of the four readings of a rate row is one equi-join to the spread quotes, and the
  first reading with a quote wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.specs import QUOTE_TYPE, RATE_LIMIT, RATE_TYPE

MAX_AGE_DAYS = 7


def parsed_quotes(responses: DataFrame) -> DataFrame:
    """(quote_date, from_code, fetched_at, to_code, rate): every usable quote of every
    response.  A body that is not JSON or has no ``rates`` object yields nothing; a
    target whose value is zero, NULL or not a number yields no quote.

    Spark's JSON reader ignores what follows a value, so the body is read as the first
    element of an array with a closing mark: text after the body hides or moves the mark.
    """
    marked = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"last":true}]')),
                         "array<struct<rates map<string,variant>, last boolean>>",
                         {"allowSingleQuotes": "false"})
    whole = (F.size("parsed") == 2) & F.col("parsed")[1]["last"]
    values = (responses.select("quote_date", "from_code", "fetched_at", marked.alias("parsed"))
              .select("quote_date", "from_code", "fetched_at",
                      F.explode(F.when(whole, F.col("parsed")[0]["rates"])).alias("to_code", "raw")))
    number = F.when(F.schema_of_variant("raw").rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                    F.try_variant_get("raw", "$", "double"))
    return (values.filter(number != 0)
            .withColumn("rate", F.try_variant_get("raw", "$", QUOTE_TYPE.simpleString()))
            .filter(F.col("rate").isNotNull()).drop("raw"))


def quote_order():
    """Latest fetch first, then the larger rate, packed into one exact decimal key (fetch
    time in microseconds above, rate below) so the aggregate stays hash-based.

    The fetch time has no time zone, so its parts are taken as they are: the session's zone,
    with its clock changes, must not reorder responses."""
    fetched = F.col("fetched_at")
    seconds = F.unix_date(fetched.cast("date")) * 86_400 + F.hour(fetched) * 3600 + F.minute(fetched) * 60
    micros = seconds.cast("decimal(38,0)") * 1_000_000 + (F.date_part(F.lit("SECOND"), fetched) * 1_000_000).cast("decimal(38,0)")
    return (micros.cast("decimal(38,0)")
            * F.lit(10**18).cast("decimal(38,0)")
            + (F.col("rate") * F.lit(10**8)).cast("decimal(38,0)"))


def fx_quotes_from_json(responses: DataFrame) -> DataFrame:
    """Daily quotes (quote_date, from_code, to_code, rate) from provider responses.

    Of several responses quoting the same date and pair, the one fetched last wins
    (equal fetch time: the larger rate).  ``quote_date`` is the requested date, not the
    one written in the body.  Codes are taken as given.
    """
    # Hash-partitioning the raw responses by (date, base) spreads the JSON parsing over
    # all tasks and already satisfies the grouping below, which adds no shuffle.
    spread = responses.repartition("quote_date", "from_code")
    best = parsed_quotes(spread).groupBy("quote_date", "from_code", "to_code").agg(
        F.max_by("rate", quote_order()).alias("rate"))
    return best.select("quote_date", "from_code", "to_code",
                       F.col("rate").cast(QUOTE_TYPE).alias("rate"))


def spread_quotes(quotes: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """One row per (on_date, from_code, to_code): the latest quote at most N days old.

    A quote serves its own date and the following days until the pair's next quote or
    until it is ``max_age_days`` old.  The window runs per currency pair over the quote
    table, which is bounded by calendar days, not by the trade data.
    """
    w = Window.partitionBy("from_code", "to_code").orderBy("quote_date")
    nxt = F.lead("quote_date").over(w)
    last = F.date_add("quote_date", max_age_days)
    until = F.when(nxt.isNull(), last).otherwise(F.least(last, F.date_sub(nxt, 1)))
    spans = quotes.select("from_code", "to_code", "quote_date",
                          F.col("rate").alias("quote"), until.alias("_until"))
    return spans.select(F.explode(F.sequence("quote_date", "_until")).alias("on_date"),
                        "from_code", "to_code", "quote_date", "quote")


def country_to_currency(codes: DataFrame, code_col: str, country_currency: DataFrame,
                        out_col: str = "currency_code") -> DataFrame:
    """Add ``out_col``: the currency of the country whose ISO alpha-3 code is ``code_col``.

    The code is matched upper-cased, without trimming; unknown or NULL codes give NULL.
    ``country_currency`` is unique on iso_code, so rows are never multiplied.
    """
    cc = country_currency.select(F.col("iso_code").alias("_iso"),
                                 F.col("currency_code").alias(out_col))
    return (codes.join(cc, F.upper(codes[code_col]) == cc["_iso"], "left").drop("_iso"))


def rate_rows_with_codes(exchange_rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rate rows whose two currency ids exist, with upper-cased names and codes."""
    cur = currencies.select("id", F.upper("name").alias("name"), F.upper("code").alias("code"))
    f = cur.select(F.col("id").alias("from_currency_id"), F.col("name").alias("from_name"),
                   F.col("code").alias("from_code"))
    t = cur.select(F.col("id").alias("to_currency_id"), F.col("name").alias("to_name"),
                   F.col("code").alias("to_code"))
    return (exchange_rates.join(f, "from_currency_id", "inner")
            .join(t, "to_currency_id", "inner"))


def _usable(code):
    return F.when(F.length(code) > 0, code)


def fx_rate_lookup(rate_rows: DataFrame, quotes: DataFrame,
                   max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """(id, rate_date, from_code, to_code, quote_date, quote) for each coded rate row.

    The quote is the one for exactly that ordered pair with the latest date on or before
    rate_date and at most ``max_age_days`` before it; NULL when none or a code is empty.
    """
    spread = spread_quotes(quotes, max_age_days)
    left = rate_rows.select("id", "rate_date", "from_code", "to_code",
                            _usable(F.col("from_code")).alias("_f"),
                            _usable(F.col("to_code")).alias("_t"))
    cond = ((left["rate_date"] == spread["on_date"]) & (left["_f"] == spread["from_code"])
            & (left["_t"] == spread["to_code"]))
    return (left.join(spread, cond, "left")
            .select(left["id"], left["rate_date"], left["from_code"], left["to_code"],
                    spread["quote_date"], spread["quote"]))


def fx_resolve_fallback(rate_rows: DataFrame, quotes: DataFrame,
                        country_currency: DataFrame, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Resolve each coded rate row by four readings of its codes.

    With f, t the stored codes and cur() the country-to-currency repair, the tiers are
    (f, t), (cur(f), t), (f, cur(t)), (cur(f), cur(t)).  The first with a quote gives
    ``rate``, ``from_code``, ``to_code`` and ``tier``.  When all miss, rate and tier are
    NULL and the codes are (cur(f), cur(t)).  Columns of ``rate_rows`` are kept, the
    stored codes renamed ``stored_from_code`` and ``stored_to_code``.

    Each tier is one left equi-join to the spread quotes (unique per day and pair, so no
    row is multiplied).  Spark broadcasts the quotes while they are below its size threshold.
    """
    rows = country_to_currency(rate_rows, "from_code", country_currency, "_cf")
    rows = country_to_currency(rows, "to_code", country_currency, "_ct")
    spread = spread_quotes(quotes, max_age_days)
    readings = [("from_code", "to_code"), ("_cf", "to_code"), ("from_code", "_ct"),
                ("_cf", "_ct")]
    out = rows
    for tier, (fc, tc) in enumerate(readings, 1):
        q = spread.select(F.col("on_date").alias(f"_d{tier}"), F.col("from_code").alias(f"_f{tier}"),
                          F.col("to_code").alias(f"_t{tier}"), F.col("quote").alias(f"_q{tier}"))
        cond = ((out["rate_date"] == q[f"_d{tier}"]) & (_usable(out[fc]) == q[f"_f{tier}"])
                & (_usable(out[tc]) == q[f"_t{tier}"]))
        out = out.join(q, cond, "left").drop(f"_d{tier}", f"_f{tier}", f"_t{tier}")
    hit = [(i, F.col(f"_q{i}").isNotNull()) for i in range(1, 5)]

    def first_hit(values):
        expr = None
        for (i, found), value in zip(hit, values):
            expr = F.when(found, value) if expr is None else expr.when(found, value)
        return expr

    renamed = [F.col(c).alias("stored_" + c) if c in ("from_code", "to_code") else F.col(c)
               for c in rate_rows.columns]
    return out.select(
        *renamed,
        first_hit([F.col(fc) for fc, _ in readings]).otherwise(F.col("_cf"))
        .alias("resolved_from_code"),
        first_hit([F.col(tc) for _, tc in readings]).otherwise(F.col("_ct"))
        .alias("resolved_to_code"),
        first_hit([F.col(f"_q{i}") for i in range(1, 5)]).cast(QUOTE_TYPE).alias("resolved_rate"),
        first_hit([F.lit(i) for i in range(1, 5)]).cast("int").alias("tier"))


def resolved_rates(exchange_rates: DataFrame, currencies: DataFrame, quotes: DataFrame,
                   country_currency: DataFrame) -> DataFrame:
    """Rate rows with the outcome of the four-tier resolution."""
    return fx_resolve_fallback(rate_rows_with_codes(exchange_rates, currencies), quotes,
                               country_currency)


def exchange_rate_rows(resolved: DataFrame) -> DataFrame:
    """Rows of the rate dimension before numbering, plus ``fits`` and ``tier``.

    The resolved rate and codes replace the stored ones; when no tier resolves, the
    stored rate and upper-cased stored codes stay.  The rate is rounded half up to 4
    places; ``fits`` is false when it is too large for the declared type.
    """
    found = F.col("tier").isNotNull()
    rate = F.round(F.when(found, F.col("resolved_rate")).otherwise(F.col("rate")), 4)
    return resolved.select(
        F.col("id").alias("rate_id"), "rate_date", "from_name",
        F.when(found, F.col("resolved_from_code")).otherwise(F.col("stored_from_code"))
        .alias("from_code"),
        "to_name",
        F.when(found, F.col("resolved_to_code")).otherwise(F.col("stored_to_code"))
        .alias("to_code"),
        rate.alias("_rate"), "tier",
    ).withColumn("fits", F.abs("_rate") < RATE_LIMIT).select(
        "rate_id", "rate_date", "from_name", "from_code", "to_name", "to_code",
        F.when(F.col("fits"), F.col("_rate").cast(RATE_TYPE)).alias("rate"),
        F.col("_rate").alias("rounded_rate"), "tier", "fits")


def fx_resolution_summary(resolved: DataFrame) -> DataFrame:
    """Rate rows per resolving tier (NULL for rows no tier resolves)."""
    return resolved.groupBy("tier").agg(F.count(F.lit(1)).alias("rate_rows"))


def quoted_codes(quotes: DataFrame) -> DataFrame:
    """Every code that appears as from_code or to_code of some quote."""
    return (quotes.select(F.col("from_code").alias("code"))
            .unionByName(quotes.select(F.col("to_code").alias("code"))).distinct())


def currency_code_repair(currencies: DataFrame, country_currency: DataFrame,
                         quotes: DataFrame) -> DataFrame:
    """Tell for each currency whether its code is a quoted currency or a country code."""
    cur = currencies.select("id", F.upper("code").alias("code"))
    q = quoted_codes(quotes).select(F.col("code").alias("_q"), F.lit(True).alias("_quoted"))
    withq = cur.join(q, cur["code"] == q["_q"], "left").drop("_q")
    mapped = country_to_currency(withq, "code", country_currency, "_cc")
    quoted = F.coalesce(F.col("_quoted"), F.lit(False))
    return mapped.select(
        "id", "code",
        F.when(quoted, F.col("code")).otherwise(F.col("_cc")).alias("repaired_code"),
        F.when(quoted, "currency").when(F.col("_cc").isNotNull(), "country")
        .otherwise("unknown").alias("kind"))


def fx_rate_changes(exchange_rates: DataFrame) -> DataFrame:
    """Each stored rate row with the previous rate of its ordered pair and the change.

    Rows of a pair are ordered by rate_date, then id; a pair's first row is its own
    previous, so its change is 0.  The lag runs within (pair, month) groups so that a pair
    with a long history is spread over many tasks; the first row of a month takes the
    last rate of the pair's latest earlier month from a small per-month table.
    """
    pair = ["from_currency_id", "to_currency_id"]
    rates = exchange_rates.withColumn("_month", F.trunc("rate_date", "month"))
    order = ["rate_date", "id"]
    w = Window.partitionBy(*pair, "_month").orderBy(*order)
    local = rates.withColumn("_prev", F.lag("rate").over(w))

    last = rates.groupBy(*pair, "_month").agg(
        F.max(F.struct(*order, "rate")).alias("_last"))
    pw = Window.partitionBy(*pair).orderBy("_month")
    carry = last.select(*pair, "_month",
                        F.lag("_last.rate").over(pw).alias("_carry"))
    nullsafe = [local[c].eqNullSafe(carry[c]) for c in pair + ["_month"]]
    cond = nullsafe[0] & nullsafe[1] & nullsafe[2]
    joined = local.join(carry, cond, "left").select(local["*"], carry["_carry"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"), F.col("rate"))
    return joined.select(
        "id", "from_currency_id", "to_currency_id", "rate_date", "rate",
        prev.cast("decimal(14,4)").alias("previous_rate"),
        (F.col("rate") - prev).cast("decimal(15,4)").alias("rate_change"))


def unresolved_rate_rows(resolved: DataFrame) -> DataFrame:
    """Rate rows that no tier resolves, with the stored codes and the repairs tried.

    These are the rows that keep their stored rate in the rate dimension; the list shows
    which currency codes need a better country-to-currency entry or a provider quote.
    """
    return resolved.filter(F.col("tier").isNull()).select(
        "id", "rate_date", F.col("stored_from_code").alias("from_code"),
        F.col("stored_to_code").alias("to_code"),
        F.col("resolved_from_code").alias("repaired_from_code"),
        F.col("resolved_to_code").alias("repaired_to_code"),
        F.col("rate").alias("stored_rate"))


def fx_quote_gaps(quotes: DataFrame) -> DataFrame:
    """(from_code, to_code, missing_date): business days with no quote for a quoted pair.

    For each pair, every Monday to Friday between its first and last quote date that has
    no usable quote.  The days are generated per pair from its own span (``sequence``),
    so no calendar is crossed with the pairs; rate lookups on these days fall back to an
    older quote, or miss when it is more than a week old.
    """
    spans = quotes.groupBy("from_code", "to_code").agg(F.min("quote_date").alias("_lo"),
                                                       F.max("quote_date").alias("_hi"))
    days = spans.select("from_code", "to_code",
                        F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    weekdays = days.filter(~F.dayofweek("missing_date").isin(1, 7))
    have = quotes.select("from_code", "to_code", F.col("quote_date").alias("missing_date"))
    return weekdays.join(have, ["from_code", "to_code", "missing_date"], "left_anti")
