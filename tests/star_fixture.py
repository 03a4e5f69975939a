"""A tiny hand-made star covering every segment, age band, orphan and rounding case.

All names, keys and amounts are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from starlens.sources.star import SalesStar

FACT_SCHEMA = ("order_number string, customer_key bigint, product_key bigint, order_date date, "
               "sales_amount decimal(18,4), quantity int, price decimal(18,4)")
CUSTOMER_SCHEMA = ("customer_key bigint, customer_number string, first_name string, last_name string, "
                   "country string, gender string, birthdate date")
PRODUCT_SCHEMA = "product_key bigint, product_name string, category string, subcategory string, cost decimal(18,2)"

CUSTOMERS = """\
1,C01,Ada,Moss,Norway,F,1965-02-28
2,C02,Ben,,Norway,M,1965-03-01
3,C03,,,Chile,,
4,C04,Dee,Park,Chile,F,2004-02-29
5,C05,Eli,Roth,,M,2005-03-01
6,C06,Fay,Sato,Kenya,F,1990-06-15
7,C07,Gus,Tan,Kenya,M,1980-01-01
"""
PRODUCTS = """\
1,Lamp,Home,Lighting,10.00
2,Lamp,Home,Outdoor,12.00
3,Rope,,,0.00
4,Tent,Camp,Shelter,80.00
5,Mug,Home,Kitchen,1.00
6,Stove,Camp,Cooking,20.00
"""
FACT = """\
O1,1,4,2024-01-31,600.00,2,300.00
O1,1,1,2024-01-31,40.00,2,20.00
O2,1,4,2024-03-01,200.01,1,200.01
O3,2,1,2024-01-15,100.00,1,100.00
O4,2,1,2024-12-31,100.00,0,0.00
O5,3,2,2024-01-01,150.00,3,50.00
O6,3,2,2024-02-29,50.00,1,50.00
O7,4,3,2024-01-10,30.00,3,10.00
O8,4,3,2024-03-10,-10.00,-1,10.00
O9,5,5,2024-03-05,,1,
O10,98,91,2024-02-10,25.00,1,25.00
O11,99,92,2024-12-01,35.00,1,35.00
O11,99,,2024-12-01,5.00,1,5.00
O12,7,4,,999.00,9,111.00
,6,3,2024-07-04,8.00,1,8.00
"""
AS_OF = dt.date(2025, 2, 28)


def parse_rows(text: str) -> list[list[str | None]]:
    """CSV rows with empty fields as None; quotes keep spaces."""
    out = []
    for rec in csv.reader(io.StringIO(text)):
        if rec:
            out.append([None if f == "" else f for f in rec])
    return out


def _typed(value: str | None, kind: str):
    if value is None:
        return None
    if kind in ("bigint", "int"):
        return int(value)
    if kind.startswith("decimal"):
        return Decimal(value)
    if kind == "date":
        return dt.date.fromisoformat(value)
    return value


def frame(spark, text: str, schema: str):
    kinds = [part.strip().split(" ", 1)[1] for part in schema.split(", ")]
    rows = [tuple(_typed(v, k) for v, k in zip(r, kinds)) for r in parse_rows(text)]
    return spark.createDataFrame(rows, schema)


def fixture_star(spark) -> SalesStar:
    return SalesStar(frame(spark, FACT, FACT_SCHEMA), frame(spark, CUSTOMERS, CUSTOMER_SCHEMA),
                     frame(spark, PRODUCTS, PRODUCT_SCHEMA))


def as_text(df) -> list[list[str | None]]:
    """Result rows as text, decimals with their scale, dates in ISO form."""
    def one(v):
        if v is None:
            return None
        if isinstance(v, dt.date):
            return v.isoformat()
        return str(v)
    return [[one(v) for v in r] for r in df.collect()]
