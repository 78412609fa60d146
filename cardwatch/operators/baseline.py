"""A stored baseline distribution that any number of later batches are compared with.

The baseline is written once: for every value of every column its place in
order, the share of rows up to it and the area below the distribution function
up to it.  A comparison looks up only the values and shares that occur in the
batches, for all batches in one pass, so the baseline is never copied for a
batch and its rows are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import running_totals
from cardwatch.session import saved


def _counts(rows: DataFrame, columns: Sequence[str], *group: str) -> DataFrame:
    """How often each value of each column occurs; NULL and NaN are left out."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    long = rows.select(*group, F.inline(F.array(*pairs))).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy(*group, "column_name", "value").agg(F.count("*").alias("n"))


def save_baseline(rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write the distributions of some columns to a new folder; a column without values has none."""
    counts = saved(_counts(rows, columns), "baseline-counts")
    # One row per column, so this side is always small.
    limits = counts.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean")
    )
    placed = counts.join(F.broadcast(limits), "column_name")
    above = F.col("value") - F.col("low")
    sums = placed.select("column_name", "value", "low", "n", (F.col("n") * above).alias("s"), F.lit(1).alias("one"))
    totals = running_totals(sums, "value", ["n", "s", "one"], ["column_name"])
    totals.select(
        "column_name",
        F.col("cum_one").alias("place"),
        "value",
        (F.col("cum_n") / F.col("total_n")).alias("share"),
        ((above * F.col("cum_n") - F.col("cum_s")) / F.col("total_n")).alias("area"),
    ).write.parquet(f"{path}/values")
    spread = F.sqrt(F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2) / F.sum("n"))
    spreads = placed.groupBy("column_name", "low", "high").agg(spread.alias("spread"))
    # The mean of equal values can be off by a rounding error; their deviation is still zero.
    deviation = F.when(F.col("low") < F.col("high"), F.col("spread")).otherwise(F.lit(0.0))
    spreads.select("column_name", "high", deviation.alias("deviation")).write.parquet(f"{path}/columns")


def _place(asked: DataFrame, stored: DataFrame, by: str) -> DataFrame:
    """For each asked number of a column, how many stored ones are at or below it (``place``)."""
    marks = stored.select("column_name", by, F.lit(1).alias("one"), F.lit(False).alias("asked")).unionByName(
        asked.select("column_name", by, F.lit(0).alias("one"), F.lit(True).alias("asked"))
    )
    merged = marks.groupBy("column_name", by).agg(F.sum("one").alias("one"), F.max("asked").alias("asked"))
    placed = running_totals(merged, by, ["one"], ["column_name"]).where("asked")
    return placed.select("column_name", by, F.col("cum_one").alias("place"))


def wasserstein_from_baseline(
    spark: SparkSession, path: str, rows: DataFrame, columns: Sequence[str], batch: str = "batch"
) -> DataFrame:
    """Per batch and column: values ``n`` and the 1-Wasserstein distance over the baseline's population deviation.

    The distance is the area between both distribution functions.  Between two
    neighbouring values of a batch its function is constant and the baseline's
    only rises, so they cross at most once; the areas on both sides of the
    crossing follow from the stored ones.  ``score`` is NULL when the baseline
    is constant or either side has no values.
    """
    values, limits = spark.read.parquet(f"{path}/values"), spark.read.parquet(f"{path}/columns")
    totals = running_totals(_counts(rows, columns, batch), "value", ["n"], [batch, "column_name"], with_next=True)
    points = saved(
        totals.join(F.broadcast(limits), "column_name", "left").select(
            batch,
            "column_name",
            "value",
            # After its last value a batch's function stays at 1 until the baseline's has arrived there.
            F.coalesce("next_value", F.greatest("high", "value")).alias("until"),
            (F.col("cum_n") / F.col("total_n")).alias("share"),
            (F.col("cum_n") == F.col("n")).alias("is_first"),
            F.col("total_n").alias("n"),
            "deviation",
        ),
        "batch-distributions",
    )
    ends = points.select("column_name", F.explode(F.array("value", "until")).alias("value"))
    lower = values.select("column_name", "place", F.col("value").alias("stored"), "share", "area")
    beyond = F.col("area") + F.col("share") * (F.col("value") - F.col("stored"))
    areas = saved(
        _place(ends, values, "value")
        .join(lower, ["column_name", "place"], "left")
        .select("column_name", "value", F.coalesce(beyond, F.lit(0.0)).alias("area")),
        "baseline-areas",
    )
    upper = values.select("column_name", (F.col("place") - 1).alias("place"), F.col("value").alias("cross"), F.col("area").alias("cross_area"))
    crossings = _place(points, values, "share").join(upper, ["column_name", "place"], "left").drop("place")

    a, b, c, x = F.col("value"), F.col("until"), F.col("share"), F.col("cross")
    start, end = F.col("area"), F.col("until_area")
    # Up to the crossing the batch's function is the higher one, after it the baseline's.
    between = (
        F.when(x.isNull() | (x >= b), c * (b - a) - (end - start))
        .when(x <= a, (end - start) - c * (b - a))
        .otherwise(c * (2 * x - a - b) + start + end - 2 * F.col("cross_area"))
    )
    before = F.when(F.col("is_first"), start).otherwise(F.lit(0.0))
    return (
        points.join(areas, ["column_name", "value"])
        .join(areas.withColumnsRenamed({"value": "until", "area": "until_area"}), ["column_name", "until"])
        .join(crossings, ["column_name", "share"])
        .groupBy(batch, "column_name", "n", "deviation")
        .agg(F.sum(before + between).alias("distance"))
        .select(
            batch,
            "column_name",
            "n",
            F.when(F.col("deviation") > 0, F.greatest("distance", F.lit(0.0)) / F.col("deviation")).alias("score"),
        )
    )
