"""Exact decimal money and percentage columns.

Money is ``decimal(18,2)`` and percentages are ``decimal(6,2)``. Spark's decimal casts
round half away from zero, so rounding is always a cast. Divisions use ``try_divide``
so a zero divisor gives NULL instead of raising under ANSI mode, and both sides are cast
to money first so the quotient keeps enough places to round only once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
PCT = DecimalType(6, 2)


def _hundred() -> Column:
    """The factor 100 as an exact decimal(3,0), so percentages stay decimal."""
    return F.lit(Decimal(100))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round to two places, half away from zero, as decimal(18,2)."""
    return _col(c).cast(MONEY)


def nonzero(c: Column | str) -> Column:
    """NULL where the value is zero, else the value (SQL NULLIF(x, 0))."""
    c = _col(c)
    return F.when(c != 0, c)


def ratio_money(num: Column | str, den: Column | str) -> Column:
    """num / den rounded to money; NULL when den is 0 or either side is NULL."""
    return F.try_divide(money(num), _col(den)).cast(MONEY)


def per_unit_money(num: Column | str, den: Column | str) -> Column:
    """num / den with both sides money and the quotient unrounded (many places)."""
    return F.try_divide(money(num), nonzero(money(den)))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded to decimal(6,2); NULL when total is 0 or NULL."""
    return F.try_divide(money(part) * _hundred(), money(total)).cast(PCT)
