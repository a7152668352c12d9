"""Exact money arithmetic and ratio rounding as Spark column expressions.

Sums stay in decimals. Rounded ratios are computed with integer arithmetic on
the decimal inputs, so a value that lies exactly on a half rounds away from
zero in every engine, instead of depending on how a double happened to land.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY_SUM, MONEY_UNITS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Sum of the non-null values, to the cent; null when every value is null."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def round_units(c: Column | str) -> Column:
    """Round a decimal half away from zero to whole units."""
    return F.round(_col(c), 0).cast(MONEY_UNITS)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for a >= 0 and b > 0 (decimal or integral)."""
    return (a - a % b) / b


def rounded_ratio(num: Column | str, den: Column | str, digits: int = 1,
                  scale: int = 100) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` places.

    Exact for decimal and integral inputs. Null when either input is null or
    the denominator is zero. Returned as a double.
    """
    num, den = _col(num), _col(den)
    k = Decimal(2 * scale * 10 ** digits)
    n = F.abs(num) * F.lit(k)
    d = F.abs(den)
    top = n + d
    bottom = d * F.lit(Decimal(2))
    q = _floor_div(top, bottom)
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    value = (signed / F.lit(Decimal(10 ** digits))).cast("double")
    # Adding 0.0 turns a negative zero into zero.
    return F.when(den != 0, value + F.lit(0.0))


def rounded_mean(total: Column | str, count: Column | str, digits: int = 0) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` places, as a decimal."""
    total, count = _col(total), _col(count)
    k = Decimal(2 * 10 ** digits)
    n = F.abs(total) * F.lit(k)
    d = F.abs(count)
    top = n + d
    q = _floor_div(top, d * F.lit(Decimal(2)))
    signed = F.when((total < 0) != (count < 0), -q).otherwise(q)
    return F.when(count != 0, (signed / F.lit(Decimal(10 ** digits))).cast(f"decimal(28,{digits})"))


def fraction(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double; null when den is zero or null."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def fraction_or_zero(num: Column | str, den: Column | str) -> Column:
    """As :func:`fraction`, but 0 when the denominator is zero or missing; null when only ``num`` is."""
    den = _col(den)
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(fraction(num, den))


def growth(cur: Column | str, prev: Column | str) -> Column:
    """Unrounded ``(cur - prev) / prev``; null when prev is zero or null."""
    cur, prev = _col(cur), _col(prev)
    return F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double"))


def growth_or_zero(cur: Column | str, prev: Column | str) -> Column:
    """As :func:`growth`, but 0 when the prior value is missing or zero; null when only ``cur`` is."""
    prev = _col(prev)
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(growth(cur, prev))


def growth_pct_rounded(cur: Column | str, prev: Column | str, digits: int = 1) -> Column:
    """``100 * (cur - prev) / prev`` rounded half away from zero; null when prev is 0."""
    cur, prev = _col(cur), _col(prev)
    return rounded_ratio(cur - prev, prev, digits=digits, scale=100)


# SQL text of the same roundings, for the DuckDB statements that state what
# several reports return. Decimal inputs with two places are turned into whole
# cents so that the division is an exact integer division.

def sql_rounded_ratio(num: str, den: str, digits: int = 1, scale: int = 100) -> str:
    """``scale * num / den`` rounded half away from zero, as DuckDB text."""
    k = 2 * scale * 10 ** digits
    n = f"abs(CAST(({num}) * 100 AS HUGEINT))"
    d = f"abs(CAST(({den}) * 100 AS HUGEINT))"
    q = f"(({k} * {n} + {d}) // (2 * {d}))"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    return (f"(CASE WHEN ({den}) <> 0 THEN CAST({sign} * {q} AS DOUBLE) / {10 ** digits} + 0.0 END)")


def sql_rounded_mean_units(total: str, count: str) -> str:
    """``total / count`` rounded half away from zero to whole units, as DuckDB text."""
    n = f"abs(CAST(({total}) * 100 AS HUGEINT))"
    d = f"abs(CAST(({count}) AS HUGEINT) * 100)"
    q = f"((2 * {n} + {d}) // (2 * {d}))"
    sign = f"(CASE WHEN (({total}) < 0) <> (({count}) < 0) THEN -1 ELSE 1 END)"
    return f"(CASE WHEN ({count}) <> 0 THEN CAST({sign} * {q} AS DECIMAL(28,0)) END)"


def sql_fraction(num: str, den: str) -> str:
    """Unrounded ``num / den`` as a double, null on a zero denominator, as DuckDB text."""
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


def sql_growth(cur: str, prev: str) -> str:
    """Unrounded ``(cur - prev) / prev``, null on a zero base, as DuckDB text."""
    return (f"(CASE WHEN ({prev}) <> 0 THEN CAST(({cur}) - ({prev}) AS DOUBLE) "
            f"/ CAST({prev} AS DOUBLE) END)")
