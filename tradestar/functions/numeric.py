"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for exact integral decimals, b > 0, corrected for division rounding."""
    q = F.floor(a / b).cast("decimal(38,0)")
    return (F.when((q + 1) * b <= a, q + 1)
            .when(q * b > a, q - 1)
            .otherwise(q))


def percent_half_up(part: Column, whole: Column, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half up to 2 places, as decimal(5,2).

    ``part`` and ``whole`` are exact numbers with ``scale`` decimal places (0 for counts,
    2 for money).  The result is computed in integers, so no floating point enters:
    hundredths = floor((20000 * part + whole) / (2 * whole)).  NULL when whole is 0.
    """
    p = (part * F.lit(10**scale)).cast("decimal(38,0)")
    w = (whole * F.lit(10**scale)).cast("decimal(38,0)")
    hundredths = _floor_div(p * 20000 + w, w * 2)
    return F.when(w != 0, (hundredths / 100).cast("decimal(5,2)"))


def rounded_quotient(part: Column, whole: Column) -> Column:
    """``part / whole`` of whole numbers (whole > 0), rounded half up to a whole number, away from zero."""
    p, w = part.cast("decimal(38,0)"), whole.cast("decimal(19,0)")
    doubled = F.abs(p) * 2 + w
    quotient = ((doubled - doubled % (w * 2)) / (w * 2)).cast("decimal(30,0)")
    return F.when(p < 0, -quotient).otherwise(quotient)


def all_true(conds) -> Column:
    """Conjunction of one or more boolean columns."""
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def any_true(conds) -> Column:
    """Disjunction of one or more boolean columns."""
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
