"""Every report on the hand-made star, checked row by row and in output order."""

from __future__ import annotations

import pytest

from starlens.plans import entity_reports as er
from starlens.plans import overview as ov
from tests.star_fixture import AS_OF, as_text, fixture_star, parse_rows

EXPECTED = {
    "sales_sanity_check": "14,11,8,7,2024-01-01,2024-12-31\n",
    "kpi_snapshot": """\
Average Selling Price,67.75
Total Orders,11.00
Total Quantity,17.00
Total Sales,1333.01
Transacting Customers,8.00
Transacting Products,7.00
""",
    "monthly_sales_trend": """\
2024-01-31,920.00,11.00,4,230.00
2024-02-29,75.00,2.00,2,37.50
2024-03-31,190.01,1.00,3,63.34
2024-07-31,8.00,1.00,0,
2024-12-31,140.00,2.00,2,70.00
""",
    "category_contribution": """\
Camp,800.01,60.02
Home,440.00,33.01
,93.00,6.98
""",
    "subcategory_sales": """\
Camp,Shelter,800.01
Home,Lighting,240.00
Home,Outdoor,200.00
,,93.00
Home,Kitchen,
""",
    "customers_by_country": "Chile,2\nKenya,2\nNorway,2\n,1\n",
    "customers_by_gender": "F,3\nM,3\n,1\n",
    "customers_by_age_group": "20-29,1\n30-39,1\n40-49,1\n50-59,1\n60+,1\nUnder 20,1\n",
    "sales_by_country": """\
Norway,1040.01,6.00,4
Chile,220.00,6.00,4
,65.00,4.00,3
Kenya,8.00,1.00,0
""",
    "top_products": """\
Tent,Camp,800.01,3.00
Lamp,Home,440.00,7.00
,,65.00,3.00
Rope,,28.00,3.00
Mug,Home,,1.00
""",
    "top_customers": """\
C01,Ada Moss,Norway,840.01,2
C02,"Ben ",Norway,200.00,2
C03," ",Chile,200.00,2
," ",,65.00,2
C04,Dee Park,Chile,20.00,2
C06,Fay Sato,Kenya,8.00,0
C05,Eli Roth,,,1
""",
    "product_pareto": """\
1,Tent,800.01,60.02,60.02
2,Lamp,240.00,18.00,78.02
3,Lamp,200.00,15.00,93.02
4,,65.00,4.88,97.90
5,Rope,28.00,2.10,100.00
6,Mug,,,100.00
""",
    "customer_report": """\
1,C01,Ada Moss,60,60+,1,VIP,2024-01-31,2024-03-01,11,2,840.01,5.00,2,3,420.01,280.00
2,C02,"Ben ",59,50-59,2,Regular,2024-01-15,2024-12-31,2,2,200.00,1.00,1,12,100.00,16.67
3,C03," ",,Unknown,3,New,2024-01-01,2024-02-29,12,2,200.00,4.00,1,2,100.00,100.00
,," ",,Unknown,4,Regular,2024-02-10,2024-12-01,2,2,65.00,3.00,2,11,32.50,5.91
4,C04,Dee Park,21,20-29,5,Occasional,2024-01-10,2024-03-10,11,2,20.00,2.00,1,3,10.00,6.67
6,C06,Fay Sato,34,30-39,6,New,2024-07-04,2024-07-04,7,0,8.00,1.00,1,1,,8.00
5,C05,Eli Roth,19,Under 20,7,New,2024-03-05,2024-03-05,11,1,,1.00,1,1,,
""",
    "product_report": """\
4,Tent,Camp,Shelter,80.00,2024-01-31,2024-03-01,11,1,Hero,3,2,800.01,3.00,1,250.01,400.01,266.67
1,Lamp,Home,Lighting,10.00,2024-01-15,2024-12-31,2,2,Core,12,3,240.00,3.00,2,60.00,80.00,20.00
2,Lamp,Home,Outdoor,12.00,2024-01-01,2024-02-29,12,3,New,2,2,200.00,4.00,1,50.00,100.00,100.00
,,,,,2024-02-10,2024-12-01,2,4,Core,11,2,65.00,3.00,2,21.67,32.50,5.91
3,Rope,,,0.00,2024-01-10,2024-07-04,7,5,Long Tail,7,2,28.00,3.00,2,9.33,14.00,4.00
5,Mug,Home,Kitchen,1.00,2024-03-05,2024-03-05,11,6,New,1,1,,1.00,1,,,
""",
}

BUILD = {
    "sales_sanity_check": lambda s: ov.sales_sanity_check(s),
    "kpi_snapshot": lambda s: ov.kpi_snapshot(s),
    "monthly_sales_trend": lambda s: ov.monthly_sales_trend(s),
    "category_contribution": lambda s: ov.category_contribution(s),
    "subcategory_sales": lambda s: ov.subcategory_sales(s),
    "customers_by_country": lambda s: ov.customers_by_country(s),
    "customers_by_gender": lambda s: ov.customers_by_gender(s),
    "customers_by_age_group": lambda s: ov.customers_by_age_group(s, AS_OF),
    "sales_by_country": lambda s: ov.sales_by_country(s),
    "top_products": lambda s: ov.top_products(s, 10),
    "top_customers": lambda s: ov.top_customers(s, 10),
    "product_pareto": lambda s: ov.product_pareto(s),
    "customer_report": lambda s: er.customer_report(s, AS_OF),
    "product_report": lambda s: er.product_report(s, AS_OF),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden(spark, name):
    got = as_text(BUILD[name](fixture_star(spark)))
    assert got == parse_rows(EXPECTED[name])


def test_empty_tables(spark):
    star = fixture_star(spark)
    empty = type(star)(star.sales.limit(0), star.customers.limit(0), star.products.limit(0))
    assert as_text(ov.sales_sanity_check(empty)) == [["0", "0", "0", "0", None, None]]
    kpis = as_text(ov.kpi_snapshot(empty))
    assert [r[0] for r in kpis] == ov.KPI_NAMES
    assert [r[1] for r in kpis] == [None, "0.00", None, None, "0.00", "0.00"]
    for build in (ov.monthly_sales_trend, ov.category_contribution, ov.product_pareto,
                  lambda s: er.customer_report(s, AS_OF), lambda s: er.product_report(s, AS_OF)):
        assert build(empty).count() == 0
