"""Reference SQL (DuckDB dialect) stating what each report returns, used by the tests.

Each file is named for the report it restates and reads the raw tables
``fact_sales``, ``dim_customers`` and ``dim_products``. DuckDB divides decimals as
doubles, so rounded quotients are computed in integer cents: for n >= 0 and d > 0 the
quotient rounded half away from zero is (2n + d) div (2d). ``{as_of}`` and similar
placeholders are filled with ``str.format``.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str, **params: object) -> str:
    """The reference SQL text for report ``name`` with its parameters filled in.

    Summaries of customers and products read tables ``customer_report`` and ``product_report``.
    """
    text = _text(name)
    return text.format(**params) if params else text


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
