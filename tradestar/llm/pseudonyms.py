"""Format-preserving pseudonyms for personal data in texts.

Card, phone and US social security numbers, IPv4 addresses and dates are checked and
then moved by a keyed Feistel permutation within their own format: a card number becomes another
one with a right check digit, a date another date.  Permutations never map two values to one, so equal values
stay linked across documents and different ones stay apart.  E-mail addresses and long
hexadecimal secrets have no small range of values; a keyed digest stands in for them.

Everything is a DataFrame expression on one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.shared import bind

ROUNDS = 10
#: What is looked for, in the order in which it is tried at each place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": "|".join(before + r"(?:19|20)\d\d#(?:0[1-9]|1[0-2])#(?:0[1-9]|[12]\d|3[01])".replace("#", mark) + after for before, mark, after in (
        (r"(?<![\d-])", "-", r"(?![\d-])"), (r"(?<![\w.])", "[.]", r"(?!\w|[.]\w)"), (r"(?<![\w/])", "/", r"(?![\w/])"))),  # no parts of web addresses
    "day": "|".join(r"(?<!\d)(?<!\d[./-])(?:(?:0[1-9]|[12]\d|3[01])#(?:0[1-9]|1[0-2])|(?:0[1-9]|1[0-2])#(?:1[3-9]|2\d|3[01]))#(?:19|20)\d\d(?![./-]?\d)".replace("#", f"[{c}]") for c in "./-"),
    "identity": r"(?<!\d)(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)",
    "phone": "|".join((
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",  # North America
        r"\+33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?\d\d){4}(?!\d)|(?<![\d+])(?<!\d[ .,-])0[1-9](?:[ .-]\d\d){4}(?![ .-]?\d)",  # France
        r"\+34[ .-]?[6-9](?:[ .-]?\d){8}(?!\d)|(?<![\d+])(?<!\d[ .,-])(?:[679]\d\d(?: \d{3}){2}|[6-9]\d\d(?: \d\d){3}|9\d \d{3} \d\d \d\d)(?![ .,]?\d)",  # Spain
        r"(?<![\d+])(?<!\d[ .,-])0[1-9]\d{1,3}(?: ?/ ?|[ -])\d{5,8}(?![ -]?\d)",  # Germany
        r"\+[1-9](?:[ .()/-]{0,3}\d){7,14}(?!\d)")),  # any country, with its code
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\d)",
}
#: The start of a phone number that stays: the country code, and in France, Spain and Germany
#: also the 0 before the area and the first digit after it, which tells the kind of number.
_PHONE_START = (r"^(?:\+(?:33|34|49)[ .-]?(?:\(0\) ?)?\d|\+(?:\d{1,3}(?=\D)|1|7|2[07]|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
                r"|(?!\d{3}[ .-]\d{3}[ .-]\d{4}$)(?:0\d|\d))")
_ANY = "|".join(PATTERNS.values())
#: Days from 1900-01-01 to 2099-12-31, as a product of two factors.
_DAYS = (17, 4297)
#: Months of these years, and days from the 13th to the 31st.
_LATE_DAYS = (2400, 19)
#: Most steps to the next date.  So many places without one in a row have a chance below 1e-30.
_WALK = 24


def permuted(value: Column, left: Column | int, right: Column | int, key: str, kind: str) -> Column:
    """The place of ``value`` in a keyed permutation of 0 .. left * right - 1.

    The value is cut into a number below ``left`` and one below ``right``; in turn, each has
    a digest of the other added to it.  Both stay in range, so no value needs a second try.
    """
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def added(half: Column, other: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), left, right, step, other), 256)
        return F.pmod(half + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size, size)

    def turn(pair: Column, step: Column) -> Column:
        return bind(added(pair["a"], pair["b"], step, left), lambda a: F.struct(a.alias("a"), added(pair["b"], a, step + ROUNDS, right).alias("b")))

    # Whole-number division: doubles would lose digits of long numbers.
    start = F.struct(F.call_function("div", value, right).alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda pair: pair["a"] * right + pair["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, at most 18."""
    size = F.length(digits)
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    half = F.floor(size / 2).cast("int")
    return F.lpad(permuted(digits.cast("long"), power(size - half), power(half), key, kind).cast("string"), size, "0")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a number whose last digit is the check digit."""
    def weighted(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), weighted)
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def _in_place_of(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, in order, and all other characters kept."""
    symbols = F.filter(F.split(found, ""), lambda c: c != "")
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(state: Column, c: Column) -> Column:
        digit = c.rlike(r"\d")
        return F.struct(F.concat(state["out"], F.when(digit, F.substring(digits, state["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (state["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(symbols, start, put, lambda state: state["out"])


def _card(found: Column, key: str) -> Column:
    def replace(digits: Column) -> Column:
        body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        whole = bind(body, lambda b: F.concat(b, F.pmod(-_check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_check_sum(digits) % 10 == 0, bind(whole, lambda w: _in_place_of(found, w))).otherwise(found)

    return bind(_digits(found), replace)


def _phone(found: Column, key: str) -> Column:
    code = F.regexp_extract(found, _PHONE_START, 0)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, bind(rest, lambda r: _in_place_of(r, _permuted_digits(_digits(r), key, "phone"))))


def _ip(found: Column, key: str) -> Column:
    number = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"), lambda n, octet: n * 256 + octet.cast("long"))
    octets = lambda n: F.concat_ws(".", *(F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)))
    return bind(permuted(number, 1 << 16, 1 << 16, key, "ip"), octets)


def _date(found: Column, key: str) -> Column:
    """Another date, written in the same order and with the same separators.

    With slashes the month is read first if it can be, with dots and dashes the day.  Dates that
    can only be read the other way, such as 31/12/1985, have a day after the 12th.  They are
    permuted among themselves, so no two dates share a pseudonym.
    """
    year_first = found.rlike(r"^\d{4}")
    month_first = found.rlike(r"^(?:(?:0\d|1[0-2])/|..[.-](?:1[3-9]|[23]\d))")
    turned = found.rlike(r"^(?:(?:1[3-9]|[23]\d)/|..[.-](?:1[3-9]|[23]\d))")
    mark = F.when(year_first, F.substring(found, 5, 1)).otherwise(F.substring(found, 3, 1))
    read = F.when(month_first, F.lit("$3-$1-$2")).otherwise(F.lit("$3-$2-$1"))
    order = F.when(year_first, F.lit("$1#$2#$3")).when(month_first, F.lit("$2#$3#$1")).otherwise(F.lit("$3#$2#$1"))
    plain = F.regexp_replace(F.translate(found, "./", "--"), F.lit(r"^(\d\d)-(\d\d)-(\d{4})$"), read).try_cast("date")
    first = F.lit("1900-01-01").cast("date")

    def late_day(place: Column) -> Column:
        """The date at a place among the 13th to 31st of all months; short months run over."""
        return F.date_add(F.add_months(first, F.call_function("div", place, F.lit(_LATE_DAYS[1])).cast("int")), (place % _LATE_DAYS[1] + 12).cast("int"))

    months = (F.year(plain) - 1900) * 12 + F.month(plain) - 1
    start = F.when(turned, months * _LATE_DAYS[1] + F.dayofmonth(plain) - 13).otherwise(F.datediff(plain, first)).cast("long")
    left, right = (F.when(turned, F.lit(late)).otherwise(F.lit(every)).cast("long") for late, every in zip(_LATE_DAYS, _DAYS))

    def step(place: Column, n: Column) -> Column:
        exists = ~turned | (F.month(late_day(place)) == F.call_function("div", place, F.lit(_LATE_DAYS[1])) % 12 + 1)
        return F.when((n > 1) & exists, place).otherwise(permuted(place, left, right, key, "date"))

    def written(place: Column) -> Column:
        day = F.when(turned, late_day(place)).otherwise(F.date_add(first, place.cast("int")))
        return F.regexp_replace(day.cast("string"), F.lit(r"^(\d{4})-(\d\d)-(\d\d)$"), F.replace(order, F.lit("#"), mark))

    # 3 of 100 places are no date: the walk along the permutation goes on until it meets one.
    place = F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), start, step)
    return F.coalesce(bind(place, written), found)  # no such day: not a date


def _identity(found: Column, key: str) -> Column:
    """Another US social security number: no area 000, 666 or from 900, no group 00, no serial 0000."""
    part = lambda at, size: F.substring(found, at, size).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    place = (area * 99 + part(5, 2) - 1) * 9999 + part(8, 4) - 1

    def written(p: Column) -> Column:
        front = F.call_function("div", p, F.lit(9999))
        number = F.call_function("div", front, F.lit(99)) + 1
        parts = (number + (number >= 666).cast("int"), 3), (front % 99 + 1, 2), (p % 9999 + 1, 4)
        return F.concat_ws("-", *(F.lpad(n.cast("string"), size, "0") for n, size in parts))

    return bind(permuted(place, 898 * 99, 9999, key, "identity"), written)


def _digest(value: Column, key: str, length: Column | int) -> Column:
    """``length`` hexadecimal digits that follow from the value and the key, at most 128."""
    return F.substring(F.sha2(F.concat_ws(":", F.lit(key), value), 512), F.lit(1), F.lit(length) if isinstance(length, int) else length)


def _email(found: Column, key: str) -> Column:
    lower = F.lower(found)
    return F.concat(_digest(lower, key, 12), F.lit("@"), _digest(F.substring_index(lower, "@", -1), key, 8), F.lit(".example"))


def _secret(found: Column, key: str) -> Column:
    other = _digest(F.lower(found), key, F.length(found))
    return F.when(found == F.upper(found), F.upper(other)).otherwise(other)


def pseudonym(found: Column, key: str) -> Column:
    """What stands in for one value that a pattern has found."""
    is_ = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(F.contains(found, F.lit("@")), _email(found, key)).when(is_("secret"), _secret(found, key)).when(is_("ip"), _ip(found, key))
            .when(is_("date") | is_("day"), _date(found, key)).when(is_("identity"), _identity(found, key)).when(is_("phone"), _phone(found, key)).otherwise(_card(found, key)))


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``; all rows and other columns stay as they are.

    Numbers that fail their check (a wrong check digit, an octet over 255, a day that no
    month has) aren't personal data and stay.  NULL texts stay NULL.  Whoever has ``key`` can
    link pseudonyms to values, so it must be kept secret and stay the same between runs.
    """
    text = docs[text_col].cast("string")
    found = F.regexp_extract_all(text, F.lit(f"({_ANY})"), F.lit(0))

    def rebuilt(values: Column) -> Column:
        between = F.split(text, _ANY, -1)
        pieces = F.zip_with(between, F.transform(values, lambda v: pseudonym(v, key)), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
        return F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(text)

    # Most texts have neither an @ nor a run of digits.
    changed = F.when(text.rlike(r"@|\d[\d .()/-]{5}|[0-9A-Fa-f]{32}"), bind(found, rebuilt)).otherwise(text)
    return docs.select(*(changed.alias(c) if c == text_col else docs[c] for c in docs.columns))
