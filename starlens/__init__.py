"""starlens: sales-star analytics as Spark DataFrame jobs.

The library reads an order-line sales fact with customer and product dimensions and
computes headline KPIs, trends, breakdowns, top lists, Pareto curves, customer and
product reports with decile segments, data-quality checks, incremental loads and
streaming views. Every report is a lazy DataFrame built from Spark built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

from starlens.sources.star import SalesStar, read_star

__all__ = ["SalesStar", "read_star"]
