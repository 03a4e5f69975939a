"""Clean star, cube, restatements, change bridge, suggestions and repeat purchases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import changes, cleaning, cube, retention
from starlens.sources.releases import publish_release, read_release
from starlens.sources.star import SalesStar


def test_cleaning_a_clean_star_changes_nothing(spark, tmp_path, odd_dir):
    cleaning.clean_star_publish(read_star(spark, odd_dir), str(tmp_path))
    first = read_release(spark, str(tmp_path))
    again = cleaning.clean_star(SalesStar(*first.values()))
    for before, after in zip(first.values(), (again.sales, again.customers, again.products), strict=True):
        assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_a_stopped_release_leaves_the_one_before(spark, tmp_path):
    root, rows = str(tmp_path), lambda x: spark.range(x)
    assert read_release(spark, root) is None
    publish_release({"a": rows(1), "b": rows(2)}, root)
    with pytest.raises(Exception, match="stopped"):
        publish_release({"a": rows(5), "b": rows(6).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))}, root)
    assert {n: t.count() for n, t in read_release(spark, root).items()} == {"a": 1, "b": 2}
    publish_release({"a": rows(3), "b": rows(4)}, root)
    assert {n: t.count() for n, t in read_release(spark, root).items()} == {"a": 3, "b": 4}


def test_effects_add_up_to_the_change(spark, sample_dir):
    rows = changes.sales_change_bridge(read_star(spark, sample_dir))
    total = F.col("new_effect") + F.col("lost_effect") + F.col("volume_effect") + F.col("price_effect")
    assert rows.where(total != F.col("change")).count() == 0 and rows.count() > 0


def test_repeat_purchases_are_learned_from_earlier_lines_only(spark, tmp_path, sample_dir):
    star, cutoff = read_star(spark, sample_dir), dt.date(2025, 6, 30)
    rows = {r.customer_key: r for r in retention.repeat_purchase_prediction(star, str(tmp_path / "a")).collect()}
    later = star.where_sales(F.col("order_date") <= F.lit(cutoff))
    same = {r.customer_key: r for r in retention.repeat_purchase_prediction(later, str(tmp_path / "b")).collect()}
    assert {k: r.probability for k, r in rows.items()} == {k: r.probability for k, r in same.items()}
    assert not any(r.bought_again for r in same.values())
    days, again = {}, set()
    for key, day in star.sales.select("customer_key", "order_date").where("customer_key IS NOT NULL AND order_date IS NOT NULL").collect():
        if day <= cutoff:
            days.setdefault(key, set()).add(day)
        elif (day - cutoff).days <= 90:
            again.add(key)
    assert {k: (r.order_days, r.days_since_last, r.bought_again) for k, r in rows.items()} == {
        k: (len(d), (cutoff - max(d)).days, k in again) for k, d in days.items()}
    quality = spark.read.parquet(str(tmp_path / "a" / "quality")).first()
    assert quality.ranking_quality > quality.ranking_quality_of_order_days - 0.03


def test_cube_does_not_repeat_lines_for_each_grouping(spark, tmp_path, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(cube, "replace_table", lambda rows, path: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()))
    cube.sales_cube_publish(read_star(spark, sample_dir), str(tmp_path))
    assert plans and "Expand" not in plans[0]
