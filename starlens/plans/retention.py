"""Which customers will buy again soon, learned from what customers did before.

The chance depends on two numbers of a customer's history: the days on which they ordered
and the days since the last of them. The model is trained as if it were one horizon
earlier: histories up to that day, and who bought in the time since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.sources.checkpoints import materialize
from starlens.sources.star import SalesStar
from starlens.sources.tables import replace_table

HISTORY = ["order_days", "days_since_last", "bought_again"]


def histories(sales: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """``customer_key``, order days and recency at ``cutoff``, and whether they bought within ``horizon`` days after it."""
    until, date = F.lit(cutoff), F.col("order_date")
    seen = F.when(date <= until, date)
    later = (date > until) & (date <= F.date_add(until, horizon))
    rows = sales.where(F.col("customer_key").isNotNull() & (date <= F.date_add(until, horizon))).groupBy("customer_key").agg(
        F.count_distinct(seen).alias("order_days"), F.date_diff(until, F.max(seen)).alias("days_since_last"), F.max(later).alias("bought_again"))
    return rows.where(F.col("order_days") > 0)


def _counts(rows: DataFrame) -> DataFrame:
    """Customers by history. There is at most one row for each pair of day numbers and outcome."""
    return rows.groupBy(*HISTORY).agg(F.count(F.lit(1)).cast("double").alias("customers")).withColumn("label", F.col("bought_again").cast("double"))


def train(sales: DataFrame, cutoff: dt.date, horizon: int):
    """The fitted model, from lines dated up to ``cutoff`` only.

    One more customer, who half bought and half did not, stands for what is not known, so a
    model exists also where all did the same or there were none.
    """
    known = sales.where(F.col("order_date") <= F.lit(cutoff))
    counts = _counts(histories(known, cutoff - dt.timedelta(days=horizon), horizon))
    unknown = sales.sparkSession.createDataFrame(
        [(1, horizon, bool(b), 0.5, float(b)) for b in (0, 1)], "order_days long, days_since_last int, bought_again boolean, customers double, label double")
    # In one order and one partition, so that the same lines always give the same model.
    rows = materialize(counts.unionByName(unknown).coalesce(1).sortWithinPartitions(*HISTORY, "customers"))
    features = SQLTransformer(statement="SELECT *, ln(1 + order_days) AS _often, ln(1 + days_since_last) AS _recent, "
                                        "ln(1 + order_days) * ln(1 + days_since_last) AS _both FROM __THIS__")
    vector = VectorAssembler(inputCols=["_often", "_recent", "_both"], outputCol="_features")
    fit = LogisticRegression(featuresCol="_features", weightCol="customers", probabilityCol="_chances", rawPredictionCol="_raw", regParam=1e-4)
    return Pipeline(stages=[features, vector, fit]).fit(rows)


def _ranking(counts: DataFrame, score: str) -> float:
    """The chance that a buyer has a higher ``score`` than a customer who did not buy; ties count half."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, weightCol="customers", numBins=0).evaluate(counts.withColumn(score, F.col(score).cast("double")))


def repeat_purchase_prediction(star: SalesStar, root: str, cutoff: dt.date | str = "2025-06-30", horizon: int = 90) -> DataFrame:
    """Each customer's chance to buy again within ``horizon`` days after ``cutoff``, beside whether they did.

    Writes the model, the predictions and their ranking quality under ``root`` and returns
    the predictions. Quality is NULL where all customers did the same.
    """
    cutoff = cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)
    sales = star.sales.select("customer_key", "order_date")
    model = train(sales, cutoff, horizon)
    model.write().overwrite().save(f"{root}/model")
    scored = model.transform(histories(sales, cutoff, horizon).withColumn("customers", F.lit(1.0)))
    table = replace_table(scored.select("customer_key", *HISTORY, vector_to_array("_chances")[1].alias("probability")), f"{root}/predictions")
    counts = materialize(table.groupBy(*HISTORY, "probability").agg(F.count(F.lit(1)).cast("double").alias("customers")).withColumn("label", F.col("bought_again").cast("double")))
    both = counts.select("label").distinct().count() == 2
    quality = [(cutoff, horizon, *(_ranking(counts, s) if both else None for s in ("probability", "order_days")))]
    replace_table(star.sales.sparkSession.createDataFrame(quality, "cutoff date, horizon int, ranking_quality double, ranking_quality_of_order_days double"), f"{root}/quality")
    return table
