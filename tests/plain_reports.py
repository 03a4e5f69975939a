"""The customer and product reports worked out row by row in plain Python, as tables for reference SQL.

Written from what the reports promise, not from how Spark computes them. Numbers are exact
fractions until they are rounded, half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import duckdb
import pyarrow as pa

from starlens.plans.sql import reference_sql

MONEY = pa.decimal128(18, 2)


def cents(value: Fraction | Decimal | int | None) -> Decimal | None:
    if value is None:
        return None
    value = Fraction(value) * 100
    whole = (2 * abs(value.numerator) + value.denominator) // (2 * value.denominator)
    return Decimal(whole if value >= 0 else -whole).scaleb(-2)


def _months(a: dt.date, b: dt.date) -> int:
    return 12 * (b.year - a.year) + b.month - a.month


def _age(born: dt.date | None, day: dt.date) -> int | None:
    if born is None:
        return None
    birthday = (born.month, 28 if (born.month, born.day) == (2, 29) and not _is_leap(day.year) else born.day)
    return day.year - born.year - ((day.month, day.day) < birthday)


def _is_leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def _lines(con: duckdb.DuckDBPyConnection, upto: dt.date | None) -> list[tuple]:
    rows = con.sql("SELECT order_number, customer_key, product_key, order_date, sales_amount, quantity FROM fact_sales WHERE order_date IS NOT NULL").fetchall()
    return [(*r[:4], cents(r[4]), r[5]) for r in rows if upto is None or r[3] <= upto]


def _grouped(lines: list[tuple], key: int, groups: dict) -> dict[tuple, list[tuple]]:
    """Lines by group; ``groups`` gives the group of each dimension row with a key."""
    columns = len(next(iter(groups.values()))[0])
    nobody = tuple(" " if isinstance(name, str) else None for name in [None, None, " " if key == 1 else None, *[None] * (columns - 3)])
    found = defaultdict(list)
    for line in lines:
        for group in groups.get(line[key], [nobody]):
            found[group].append(line)
    return found


def _total(values: list) -> Decimal | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _measures(found: dict, day: dt.date, other: int, segments: tuple[str, str, str]) -> list[dict]:
    rows = []
    for group, lines in found.items():
        dates, sales = [x[3] for x in lines], _total([x[4] for x in lines])
        orders, active = len({x[0] for x in lines} - {None}), _months(min(dates), max(dates)) + 1
        per = lambda n: cents(Fraction(sales) / n) if sales is not None and n else None
        rows.append({"group": group, "first": min(dates), "last": max(dates), "recency": _months(max(dates), day), "orders": orders, "sales": sales,
                     "units": cents(_total([x[5] for x in lines])), "others": len({x[other] for x in lines} - {None}), "active": active,
                     "per_order": per(orders), "per_month": per(active), "lines": lines})
    rows.sort(key=lambda r: (r["sales"] is None, -(r["sales"] or 0), [(v is not None, v) for v in r["group"]]))
    small, larger = divmod(len(rows), 10)
    tiles = [t + 1 for t in range(10) for _ in range(small + (t < larger))]
    for row, tile in zip(rows, tiles, strict=True):
        row["tile"] = tile
        row["segment"] = "New" if row["active"] <= 2 else segments[0] if tile == 1 else segments[1] if tile <= 4 else segments[2]
    return rows


def customer_report(con: duckdb.DuckDBPyConnection, day: dt.date, upto: dt.date | None = None, country: bool = False) -> pa.Table:
    groups = defaultdict(list)
    for key, number, first, last, born, place in con.sql("SELECT customer_key, customer_number, first_name, last_name, birthdate, country FROM dim_customers").fetchall():
        if key is not None:
            groups[key].append((key, number, f"{first or ''} {last or ''}", _age(born, day), *([place] if country else [])))
    rows = _measures(_grouped(_lines(con, upto), 1, groups), day, 2, ("VIP", "Regular", "Occasional"))
    band = lambda a: "Unknown" if a is None else "Under 20" if a < 20 else "60+" if a >= 60 else f"{a // 10}0-{a // 10}9"
    columns = [("customer_key", pa.int64(), lambda r: r["group"][0]), ("customer_number", pa.string(), lambda r: r["group"][1]), ("customer_name", pa.string(), lambda r: r["group"][2]),
               ("age", pa.int64(), lambda r: r["group"][3]), *([("country", pa.string(), lambda r: r["group"][4])] if country else []),
               ("age_group", pa.string(), lambda r: band(r["group"][3])), ("sales_decile", pa.int64(), lambda r: r["tile"]), ("customer_segment", pa.string(), lambda r: r["segment"]),
               *((n, pa.date32(), lambda r, k=k: r[k]) for n, k in (("first_order_date", "first"), ("last_order_date", "last"))),
               *((n, t, lambda r, k=k: r[k]) for n, t, k in (
                   ("recency_in_months", pa.int64(), "recency"), ("total_orders", pa.int64(), "orders"), ("total_sales", MONEY, "sales"), ("total_quantity", MONEY, "units"),
                   ("total_products", pa.int64(), "others"), ("active_months", pa.int64(), "active"), ("avg_order_value", MONEY, "per_order"), ("avg_monthly_spend", MONEY, "per_month")))]
    return pa.table([pa.array([f(r) for r in rows], t) for _, t, f in columns], names=[n for n, _, _ in columns])


def product_report(con: duckdb.DuckDBPyConnection, day: dt.date, upto: dt.date | None = None) -> pa.Table:
    groups = defaultdict(list)
    for row in con.sql("SELECT product_key, product_name, category, subcategory, cost FROM dim_products WHERE product_key IS NOT NULL").fetchall():
        groups[row[0]].append(row)
    rows = _measures(_grouped(_lines(con, upto), 2, groups), day, 1, ("Hero", "Core", "Long Tail"))

    def price(lines: list[tuple]) -> Decimal | None:
        each = [Fraction(x[4]) / x[5] for x in lines if x[4] is not None and x[5]]
        return cents(sum(each) / len(each)) if each else None

    columns = [*((n, t, lambda r, i=i: r["group"][i]) for i, (n, t) in enumerate((
        ("product_key", pa.int64()), ("product_name", pa.string()), ("category", pa.string()), ("subcategory", pa.string()), ("cost", MONEY)))),
        *((n, t, lambda r, k=k: r[k]) for n, t, k in (
            ("first_sale_date", pa.date32(), "first"), ("last_sale_date", pa.date32(), "last"), ("recency_in_months", pa.int64(), "recency"), ("revenue_decile", pa.int64(), "tile"),
            ("product_segment", pa.string(), "segment"), ("active_months", pa.int64(), "active"), ("total_orders", pa.int64(), "orders"), ("total_sales", MONEY, "sales"),
            ("total_quantity", MONEY, "units"), ("total_customers", pa.int64(), "others"))),
        ("avg_selling_price", MONEY, lambda r: price(r["lines"])), ("avg_order_revenue", MONEY, lambda r: r["per_order"]), ("avg_monthly_revenue", MONEY, lambda r: r["per_month"])]
    return pa.table([pa.array([f(r) for r in rows], t) for _, t, f in columns], names=[n for n, _, _ in columns])


def with_reports(con: duckdb.DuckDBPyConnection, day: dt.date) -> duckdb.DuckDBPyConnection:
    """``con`` with both reports at ``day`` as tables of their names."""
    con.register("customer_report", customer_report(con, day))
    con.register("product_report", product_report(con, day))
    return con


def reference(name: str, **params: object) -> str:
    """Reference SQL of a report; the two reports above are their own tables."""
    return f"SELECT * FROM {name}" if name in ("customer_report", "product_report") else reference_sql(name, **params)
