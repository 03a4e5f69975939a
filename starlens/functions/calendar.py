"""Calendar columns: month labels, month boundaries crossed and age in years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: Column | str | dt.date | None) -> Column:
    """A date column from a Column, an ISO string, a date, or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def month_end(c: Column | str) -> Column:
    """Last day of the date's calendar month, the label of a month."""
    return F.last_day(_col(c))


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from start to end, as bigint.

    31 January to 1 February is 1, and 1 January to 31 January is 0. Negative when
    end lies in an earlier month. Spark's own month difference counts elapsed months
    instead, which differs at month ends.
    """
    s, e = _col(start), _col(end)
    return (
        (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    ).cast("bigint")


def age_in_years(birthdate: Column | str, as_of: Column) -> Column:
    """Completed years from birthdate to as_of, as bigint; NULL for a NULL birthdate.

    Years crossed, minus one when the birthday moved forward by that many years falls
    after as_of. Adding years clamps 29 February to 28 February in a non-leap year, so
    someone born on 2004-02-29 is 21 on 2025-02-28. Birthdates after as_of give
    negative ages.
    """
    b = _col(birthdate)
    years = F.year(as_of) - F.year(b)
    moved = F.add_months(b, years * 12)
    return (years - F.when(moved > as_of, 1).otherwise(0)).cast("bigint")
