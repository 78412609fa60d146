"""Forecast quality monitoring over time periods that may overlap.

Rows are tagged with every period that contains them by exploding a short,
fixed list of periods on each row (no join).  Quality metrics are grouped
aggregates per period; exact quantiles come from value counts and running
totals rather than sorting a whole period in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.stats import normal_quantile
from cardwatch.operators.cumulative import running_totals


@dataclass(frozen=True)
class Period:
    name: str
    begin: dt.date
    end: dt.date  # inclusive


def periods_column(periods: Sequence[Period]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(p.name).alias("name"),
                F.lit(p.begin.isoformat()).cast("date").alias("begin"),
                F.lit(p.end.isoformat()).cast("date").alias("end"),
            )
            for p in periods
        ]
    )


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns are the target, the prediction, numerical and categorical features."""

    target: str
    prediction: str | None
    numerical: Sequence[str]
    categorical: Sequence[str]

    def columns(self) -> list[str]:
        extra = [self.target] + ([self.prediction] if self.prediction else [])
        return list(self.numerical) + list(self.categorical) + extra


def select_by_role(df: DataFrame, roles: ColumnRoles, keep: Sequence[str] = ()) -> DataFrame:
    """Project the role columns (features, target, prediction) plus any key columns to keep."""
    return df.select(*keep, *roles.columns())


def sort_by_time(df: DataFrame, time_col: str) -> DataFrame:
    """Time order for output (a range-partitioned sort, so it scales with the data)."""
    return df.orderBy(time_col)


def tag_periods(df: DataFrame, periods: Sequence[Period], date_col: str, out: str = "period") -> DataFrame:
    """One row per input row and period containing its date (both ends inclusive); rows in none are dropped."""
    d = F.col(date_col)
    matching = F.filter(periods_column(periods), lambda p: (d >= p["begin"]) & (d <= p["end"]))
    return df.withColumn("__p", F.explode(matching)).withColumn(out, F.col("__p.name")).drop("__p")


def hour_timestamp(date_col: str, hour_col: str) -> Column:
    """The time index: a date plus a number of hours."""
    return F.col(date_col).cast("timestamp") + F.make_dt_interval(hours=F.col(hour_col))


def with_error(df: DataFrame, prediction: str, target: str) -> DataFrame:
    """Rows with both values present and ``error = prediction - target``."""
    return df.where(F.col(prediction).isNotNull() & F.col(target).isNotNull()).withColumn(
        "error", F.col(prediction).cast("double") - F.col(target).cast("double")
    )


def regression_quality(errors: DataFrame, group_cols: Sequence[str], target: str) -> DataFrame:
    """n, mean error, MAE, MAPE (non-zero targets), error deviations, RMSE, R² and largest error per group."""
    e, y = F.col("error"), F.col(target).cast("double")
    ape = F.when(y != 0, F.abs(e) / F.abs(y))
    sse = F.sum(e * e)
    sst = F.var_pop(y) * F.count("*")
    return errors.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.avg(e).alias("me"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(ape) * 100).alias("mape"),
        F.stddev_samp(e).alias("error_std"),
        F.stddev_samp(F.abs(e)).alias("abs_error_std"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
        F.max(F.abs(e)).alias("max_abs_error"),
    )


def error_over_time(errors: DataFrame, time_col: str, target: str, prediction: str) -> DataFrame:
    e, y = F.col("error"), F.col(target).cast("double")
    ape = F.when(y != 0, F.abs(e) / F.abs(y))
    return errors.groupBy(time_col).agg(
        F.count("*").alias("n"),
        F.avg(y).alias("mean_cnt"),
        F.avg(F.col(prediction).cast("double")).alias("mean_forecast"),
        F.avg(e).alias("me"),
        F.stddev_samp(e).alias("error_std"),
        (F.avg(ape) * 100).alias("mape"),
    )


def error_histogram(errors: DataFrame, periods: Sequence[Period], bins: int = 20) -> DataFrame:
    """Counts per period and bin over ``bins`` equal bins of [lo, hi] shared by all periods; empty bins included."""
    bounds = errors.agg(F.min("error").alias("lo"), F.max("error").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("error") - lo) / width), F.lit(bins - 1))
    ).cast("int")
    counts = errors.groupBy("period", b.alias("bin")).agg(F.count("*").alias("count"))
    grid = (
        errors.sparkSession.range(1)
        .select(F.explode(F.array(*[F.lit(p.name) for p in periods])).alias("period"))
        .select("period", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    )
    out = grid.join(counts, ["period", "bin"], "left")
    return out.select(
        "period",
        "bin",
        (lo + F.col("bin") * width).alias("bin_start"),
        (lo + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def exact_quantiles(values: DataFrame, group_cols: Sequence[str], value_col: str, qs: Sequence[float]) -> DataFrame:
    """The smallest value whose share of values at or below it is at least q, per group and q.

    Exact: values are counted, running totals are formed range by range, and
    each q picks the first value whose running share reaches it.
    """
    group_cols = list(group_cols)
    counts = values.groupBy(*group_cols, value_col).agg(F.count("*").alias("__c"))
    cum = running_totals(counts, value_col, ["__c"], group_cols)
    grid = cum.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    reached = grid.where(F.col("cum___c") / F.col("total___c") >= F.col("q"))
    return reached.groupBy(*group_cols, "q").agg(F.min(value_col).alias("quantile"))


NORMALITY_QS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def error_normality(errors: DataFrame, qs: Sequence[float] = NORMALITY_QS) -> DataFrame:
    """Error quantiles per period beside the quantiles of a normal with the period's mean and deviation."""
    quant = exact_quantiles(errors, ["period"], "error", qs)
    moments = errors.groupBy("period").agg(F.avg("error").alias("mu"), F.stddev_samp("error").alias("sd"))
    z = F.element_at(F.create_map(*[x for q in qs for x in (F.lit(float(q)), F.lit(normal_quantile(q)))]), F.col("q"))
    return quant.join(moments, "period").select(
        "period", "q", F.col("quantile").alias("error_quantile"), (F.col("mu") + F.col("sd") * z).alias("normal_quantile")
    )


def error_bias(errors: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Under-forecast, majority and over-forecast groups by the error quantiles, with a profile of each."""
    q = exact_quantiles(errors, ["period"], "error", [low, high])
    cuts = q.groupBy("period").agg(
        F.max(F.when(F.col("q") == low, F.col("quantile"))).alias("q_low"),
        F.max(F.when(F.col("q") == high, F.col("quantile"))).alias("q_high"),
    )
    e = F.col("error")
    grouped = errors.join(cuts, "period").withColumn(
        "group",
        F.when(e <= F.col("q_low"), "under").when(e >= F.col("q_high"), "over").otherwise("majority"),
    )
    stats = grouped.groupBy("period", "group").agg(
        F.count("*").alias("n"),
        F.avg(e).alias("mean_error"),
        F.avg("temp").alias("mean_temp"),
        F.avg("hum").alias("mean_hum"),
        F.avg("hr").alias("mean_hr"),
    )
    modes = (
        grouped.groupBy("period", "group", "workingday")
        .agg(F.count("*").alias("c"))
        .groupBy("period", "group")
        .agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("workingday"))).alias("m"))
        .select("period", "group", F.col("m.workingday").cast("int").alias("mode_workingday"))
    )
    return stats.join(modes, ["period", "group"])
