"""The hourly demand forecaster: a random forest regressor on weather and calendar features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERICAL = ["temp", "atemp", "hum", "windspeed", "mnth", "hr", "weekday"]
CATEGORICAL = ["season", "holiday", "workingday"]
TARGET = "cnt"
ROWS_PER_PART = 1_000_000


def usable(df: DataFrame, features: Sequence[str] = NUMERICAL + CATEGORICAL, target: str = TARGET) -> DataFrame:
    """Rows with every feature and the target present."""
    cond = F.col(target).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def forest(num_trees: int = 50, seed: int = 0, max_depth: int = 10, by_station: bool = False) -> Pipeline:
    """Fifty trees over all features at each split; the few-valued categories enter as numbers.

    With ``by_station`` the station enters as its mean demand in the training
    rows (the mean of all for a new station), so any number of stations costs
    one feature.
    """
    levels = ["station_demand"] if by_station else []
    assembler = VectorAssembler(inputCols=NUMERICAL + CATEGORICAL + levels, outputCol="features")
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
    )
    if not by_station:
        return Pipeline(stages=[assembler, rf])
    encoder = TargetEncoder(
        inputCols=["station_id"], outputCols=["station_level"], labelCol="label", targetType="continuous", handleInvalid="keep"
    )
    # The encoder marks its output as a category, but the trees shall read it as a number.
    number = SQLTransformer(statement="SELECT *, station_level + 0.0D AS station_demand FROM __THIS__")
    return Pipeline(stages=[encoder, number, assembler, rf])


def in_few_parts(df: DataFrame) -> DataFrame:
    """The same rows in a partition or two for each core, and in more only where that many rows need them.

    At every level of its trees a forest shuffles the statistics of all open
    nodes from each partition, however few rows it has.
    """
    parts = max(2 * df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_PART)
    return df.coalesce(parts) if df.rdd.getNumPartitions() > parts else df


def fit(df: DataFrame, **kwargs) -> PipelineModel:
    return forest(**kwargs).fit(in_few_parts(df).withColumn("label", F.col(TARGET).cast("double")))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).drop("features")
