"""Column expressions shared by the reports: money, calendar, labels."""

from starlens.functions.money import (
    MONEY,
    PCT,
    money,
    nonzero,
    per_unit_money,
    percent_of,
    ratio_money,
)
from starlens.functions.calendar import (
    age_in_years,
    month_boundaries,
    month_end,
)
from starlens.functions.labels import (
    age_band,
    customer_segment,
    full_name,
    product_segment,
)

__all__ = [
    "MONEY",
    "PCT",
    "money",
    "nonzero",
    "per_unit_money",
    "percent_of",
    "ratio_money",
    "age_in_years",
    "month_boundaries",
    "month_end",
    "age_band",
    "customer_segment",
    "full_name",
    "product_segment",
]
