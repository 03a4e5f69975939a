"""Label columns: names, age bands and decile-based segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """first, one space, last; a NULL part reads as empty text, the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                    F.coalesce(_col(last), F.lit("")))


# Age bands, lower bound inclusive, checked in order after the NULL test.
AGE_BANDS = [(20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59")]
AGE_TOP_BAND = "60+"
AGE_UNKNOWN = "Unknown"


def age_band(age: Column | str) -> Column:
    """'Unknown' for NULL, 'Under 20' below 20 (negatives too), ten-year bands, '60+'."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(AGE_UNKNOWN))
    for upper, label in AGE_BANDS:
        expr = expr.when(a < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_TOP_BAND))


def _segment(active_months: Column | str, decile: Column | str, labels: tuple[str, str, str, str],
             new_max_months: int, top_decile: int, middle_max_decile: int) -> Column:
    months, d = _col(active_months), _col(decile)
    new, top, middle, rest = labels
    return (F.when(months <= new_max_months, F.lit(new))
            .when(d <= top_decile, F.lit(top))
            .when(d <= middle_max_decile, F.lit(middle))
            .otherwise(F.lit(rest)))


# Customer segments: at most 2 active months is New (tested first), decile 1 VIP,
# deciles 2-4 Regular, the rest Occasional.
CUSTOMER_SEGMENTS = ("New", "VIP", "Regular", "Occasional")
# Product segments follow the same rule with their own labels.
PRODUCT_SEGMENTS = ("New", "Hero", "Core", "Long Tail")


def customer_segment(active_months: Column | str, decile: Column | str,
                     new_max_months: int = 2, top_decile: int = 1,
                     middle_max_decile: int = 4) -> Column:
    """New, VIP, Regular or Occasional from active months and sales decile."""
    return _segment(active_months, decile, CUSTOMER_SEGMENTS,
                    new_max_months, top_decile, middle_max_decile)


def product_segment(active_months: Column | str, decile: Column | str,
                    new_max_months: int = 2, top_decile: int = 1,
                    middle_max_decile: int = 4) -> Column:
    """New, Hero, Core or Long Tail from active months and revenue decile."""
    return _segment(active_months, decile, PRODUCT_SEGMENTS,
                    new_max_months, top_decile, middle_max_decile)
