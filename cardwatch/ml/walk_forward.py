"""Walk-forward models: every month is judged by a model that was trained on earlier months only."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.ml.fraud import CONVERGING, LRSettings, apply_classifier, fit_classifier
from cardwatch.session import saved

SCORED = "month string, tx_amount double, tx_fraud bigint, probability double, prediction int"


@dataclass
class JudgedMonth:
    month: str
    train_rows: int
    test_rows: int
    test_fraud: int
    model: PipelineModel | None  # none if the earlier months lack a class


@dataclass
class WalkForward:
    """``rows`` with their features and ``month``, and the months after the first, each with its own model."""

    rows: DataFrame
    months: list[JudgedMonth]

    def scored(self, earlier: bool = False) -> DataFrame:
        """Each judged month's rows scored by its model; with ``earlier``, the rows that the model learnt from.

        A row is in the second form once for every later month.  ``month`` is
        the judged one.
        """
        parts = [
            apply_classifier(
                judged.model, self.rows.where(F.col("month") < judged.month if earlier else F.col("month") == judged.month)
            ).select(F.lit(judged.month).alias("month"), "tx_amount", "tx_fraud", "probability", "prediction")
            for judged in self.months
            if judged.model is not None
        ]
        empty = self.rows.sparkSession.createDataFrame([], SCORED)
        return reduce(DataFrame.union, parts) if parts else empty


def walk_forward(rows: DataFrame, settings: LRSettings = CONVERGING) -> WalkForward:
    """Train one model per calendar month (UTC) of ``tx_datetime``, on the labelled rows of all months before.

    ``rows`` have the model's features.  Scaling and balance are learnt from
    the same earlier rows.  Only one small row of counts per month reaches the
    Spark driver.
    """
    dated = saved(rows.withColumn("month", F.date_format("tx_datetime", "yyyy-MM")), "walk-forward")
    counts = dated.groupBy("month").agg(F.count("*").alias("n"), F.count_if(F.col("tx_fraud") == 1).alias("frauds"))
    months, before, frauds = [], 0, 0
    for row in counts.orderBy("month").collect():
        if before:
            model = None
            if 0 < frauds < before:
                copies = F.when(F.col("tx_fraud") == 1, float(max(1, (before - frauds) // frauds))).otherwise(1.0)
                model = fit_classifier(dated.where(F.col("month") < row["month"]).withColumn("copies", copies), settings)
            months.append(JudgedMonth(row["month"], before, row["n"], row["frauds"], model))
        before, frauds = before + row["n"], frauds + row["frauds"]
    return WalkForward(dated, months)
