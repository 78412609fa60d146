"""Experiment tracking as tables: run history, champions, promotion and run comparison.

Run history is a long table ``(experiment, run_id, key, step, value,
logged_at)`` with parameters in ``(experiment, run_id, key, value)``.  Logging
appends rows; reading back picks the latest row per key.  Tests between runs
reduce each run to ``(n, mean, variance)`` of its replicates first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.stats import nan_to_null, t_test_p_udf

AUC_REPLICATE_KEY = "roc_auc"
AUC_MEAN_KEY = "roc_auc_mean"
THROUGHPUT_KEY = "transactions_per_second_processed_and_returned"


def latest_run_metrics(metrics: DataFrame) -> DataFrame:
    """Per (run, key): the value at the highest step (then latest time, then higher value), with counts."""
    best = F.max(F.struct("step", "logged_at", "value", "experiment")).alias("b")
    grouped = metrics.groupBy("run_id", "key").agg(
        best, F.count_distinct("step").alias("steps"), F.count("*").alias("n_logged")
    )
    return grouped.select(
        F.col("b.experiment").alias("experiment"),
        "run_id",
        "key",
        F.col("b.step").alias("step"),
        F.col("b.value").alias("value"),
        "steps",
        "n_logged",
    )


def run_value_latest_time(metrics: DataFrame, key: str) -> DataFrame:
    """Per run: the value of ``key`` logged last (ties by higher step); a NaN there counts as absent."""
    picked = (
        metrics.where(F.col("key") == key)
        .groupBy("experiment", "run_id")
        .agg(F.max(F.struct("logged_at", "step", "value")).alias("b"))
    )
    return picked.select("experiment", "run_id", F.col("b.value").alias(key)).where(~F.isnan(F.col(key)))


def replicate_values(metrics: DataFrame, key: str = AUC_REPLICATE_KEY) -> DataFrame:
    """One value per (run, step) of ``key``: the latest logged; NaN values are left out."""
    picked = (
        metrics.where(F.col("key") == key)
        .groupBy("experiment", "run_id", "step")
        .agg(F.max(F.struct("logged_at", "value")).alias("b"))
    )
    return picked.select("experiment", "run_id", "step", F.col("b.value").alias("value")).where(
        ~F.isnan(F.col("value"))
    )


def replicate_stats(metrics: DataFrame, key: str = AUC_REPLICATE_KEY) -> DataFrame:
    """Per run: replicate count, mean and the sum of squared deviations."""
    reps = replicate_values(metrics, key)
    return reps.groupBy("experiment", "run_id").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value") * (F.count("*") - 1), F.lit(0.0)).alias("ss"),
    )


def run_order(metrics: DataFrame) -> DataFrame:
    """Per run: the time of its first logged metric, which orders runs within an experiment."""
    return metrics.groupBy("experiment", "run_id").agg(F.min("logged_at").alias("first_at"))


def pooled_t_test(n1, m1, ss1, n2, m2, ss2):
    """Student's two-sample t with pooled variance; returns (t, df, p) columns, NULL when undefined."""
    df = n1 + n2 - F.lit(2)
    s2 = F.try_divide(ss1 + ss2, df)
    valid = (df >= 1) & (s2 > 0)
    t = F.when(valid, (m1 - m2) / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    p = F.when(valid, nan_to_null(t_test_p_udf(t, df.cast("double"))))
    return t, df, p


def best_run(metrics: DataFrame) -> DataFrame:
    """Per experiment, the training run with the highest mean bootstrap AUC (ties by lower run id)."""
    means = run_value_latest_time(metrics, AUC_MEAN_KEY)
    best = means.groupBy("experiment").agg(
        F.min(F.struct((-F.col(AUC_MEAN_KEY)).alias("neg_mean"), F.col("run_id"))).alias("b")
    )
    return best.select("experiment", F.col("b.run_id").alias("run_id"), (-F.col("b.neg_mean")).alias(AUC_MEAN_KEY))


def compare_with_previous(metrics: DataFrame) -> DataFrame:
    """Each run with replicate AUCs against the run just before it in the same experiment."""
    stats = replicate_stats(metrics).join(run_order(metrics), ["experiment", "run_id"])
    w = Window.partitionBy("experiment").orderBy("first_at", "run_id")
    prev = stats.select(
        "*",
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("n").over(w).alias("n_previous"),
        F.lag("mean").over(w).alias("mean_previous"),
        F.lag("ss").over(w).alias("ss_previous"),
    ).where(F.col("previous_run_id").isNotNull())
    t, _, p = pooled_t_test(
        F.col("n"), F.col("mean"), F.col("ss"), F.col("n_previous"), F.col("mean_previous"), F.col("ss_previous")
    )
    return prev.select(
        "experiment",
        "run_id",
        "previous_run_id",
        F.col("n").alias("n_current"),
        "n_previous",
        F.col("mean").alias("mean_current"),
        "mean_previous",
        t.alias("t_stat"),
        p.alias("p_value"),
    )


def promotion_gate(metrics: DataFrame, alpha: float = 0.05) -> DataFrame:
    """For every training run, whether it beats the best earlier run of its experiment.

    The champion is the earlier training run with the highest mean AUC (the
    run itself is never its own champion).  A run is accepted when there is no
    champion, or when its mean is higher and the pooled t-test of the
    replicate AUCs gives p < ``alpha``.
    """
    means = run_value_latest_time(metrics, AUC_MEAN_KEY)
    ordered = means.join(run_order(metrics), ["experiment", "run_id"])
    w = Window.partitionBy("experiment").orderBy("first_at", "run_id")
    ranked = ordered.withColumn("pos", F.row_number().over(w))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    champ = ranked.withColumn(
        "c", F.max(F.struct(F.col(AUC_MEAN_KEY), (-F.col("pos")).alias("neg_pos"), F.col("run_id"))).over(earlier)
    ).select("experiment", "run_id", AUC_MEAN_KEY, F.col("c.run_id").alias("champion_run_id"),
             F.col(f"c.{AUC_MEAN_KEY}").alias("champion_mean"))
    stats = replicate_stats(metrics).select("run_id", "n", "mean", "ss")
    cur = stats.select(*[F.col(c).alias(f"cur_{c}") for c in stats.columns])
    ch = stats.select(*[F.col(c).alias(f"ch_{c}") for c in stats.columns])
    joined = champ.join(cur, F.col("run_id") == F.col("cur_run_id"), "left").join(
        ch, F.col("champion_run_id") == F.col("ch_run_id"), "left"
    )
    _, _, p = pooled_t_test(
        F.col("cur_n"), F.col("cur_mean"), F.col("cur_ss"), F.col("ch_n"), F.col("ch_mean"), F.col("ch_ss")
    )
    with_p = joined.withColumn("p_value", F.when(F.col("champion_run_id").isNotNull(), p))
    accepted = F.when(F.col("champion_run_id").isNull(), F.lit(True)).otherwise(
        F.coalesce((F.col(AUC_MEAN_KEY) > F.col("champion_mean")) & (F.col("p_value") < alpha), F.lit(False))
    )
    return with_p.select(
        "experiment", "run_id", AUC_MEAN_KEY, "champion_run_id", "champion_mean", "p_value", accepted.alias("accepted")
    )


SUMMARY_PARAMS = {
    "reg_param": "optimal_regParam",
    "elastic_net_param": "optimal_elasticNetParam",
    "begin_text": "begin",
    "end_text": "end",
}
SUMMARY_METRICS = {
    "roc_auc_mean": "roc_auc_mean",
    "p_value": "p-value",
    "me": "me",
    "mae": "mae",
    "drift_share": "drift_share",
}


def run_summary(metrics: DataFrame, params: DataFrame) -> DataFrame:
    """One wide row per run with its parameters, headline metrics and replicate count."""
    p = params.groupBy("run_id").agg(
        F.first("experiment").alias("p_experiment"),
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(name) for name, k in SUMMARY_PARAMS.items()],
    )
    latest = metrics.groupBy("experiment", "run_id", "key").agg(
        F.max(F.struct("step", "logged_at", "value")).alias("b")
    )
    m = latest.groupBy("run_id").agg(
        F.first("experiment").alias("m_experiment"),
        *[F.max(F.when(F.col("key") == k, F.col("b.value"))).alias(name) for name, k in SUMMARY_METRICS.items()],
    )
    reps = (
        metrics.where((F.col("key") == AUC_REPLICATE_KEY) & ~F.isnan("value"))
        .groupBy("run_id")
        .agg(F.count_distinct("step").alias("replicates"))
    )
    joined = p.join(m, "run_id", "full").join(reps, "run_id", "left")
    return joined.select(
        "run_id",
        F.coalesce("m_experiment", "p_experiment").alias("experiment"),
        *SUMMARY_PARAMS.keys(),
        *SUMMARY_METRICS.keys(),
        F.coalesce("replicates", F.lit(0)).cast("bigint").alias("replicates"),
    )


def throughput_history(metrics: DataFrame, key: str = THROUGHPUT_KEY) -> DataFrame:
    """Per streaming run: batches logged and mean, minimum and maximum records per second."""
    picked = (
        metrics.where(F.col("key") == key)
        .groupBy("experiment", "run_id", "step")
        .agg(F.max(F.struct("logged_at", "value")).alias("b"))
        .select("experiment", "run_id", "step", F.col("b.logged_at").alias("logged_at"), F.col("b.value").alias("v"))
        .where(~F.isnan("v"))
    )
    return picked.groupBy("experiment", "run_id").agg(
        F.count_distinct("step").alias("batches"),
        F.avg("v").alias("mean_tps"),
        F.min("v").alias("min_tps"),
        F.max("v").alias("max_tps"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def metrics_rows(experiment: str, run_id: str, values: DataFrame, logged_at_col: str = "logged_at") -> DataFrame:
    """Unpivot a wide result (one row per step, one column per metric) into run-history rows."""
    metric_cols = [c for c in values.columns if c not in ("step", logged_at_col)]
    long = values.unpivot(["step", logged_at_col], metric_cols, "key", "value")
    return long.select(
        F.lit(experiment).alias("experiment"),
        F.lit(run_id).alias("run_id"),
        "key",
        F.col("step").cast("int").alias("step"),
        F.col("value").cast("double").alias("value"),
        F.col(logged_at_col).alias("logged_at"),
    )


def log_run(history_dir: str, metrics: DataFrame, params: DataFrame | None = None) -> None:
    """Append a run's metric rows (and parameter rows) to the run-history tables."""
    metrics.write.mode("append").parquet(f"{history_dir}/run_metrics")
    if params is not None:
        params.write.mode("append").parquet(f"{history_dir}/run_params")


def log_new_runs(
    spark: SparkSession, history_dir: str, experiment: str, measured: Sequence[tuple[dict[str, object], dict[str, float | None]]]
) -> None:
    """Append one new tracked run for each pair of parameters and metrics; metrics without a value are left out."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metrics, params = [], []
    for own_params, values in measured:
        run_id = uuid.uuid4().hex
        params += [(experiment, run_id, key, str(value)) for key, value in own_params.items()]
        metrics += [(experiment, run_id, key, 0, float(value), now) for key, value in values.items() if value is not None]
    log_run(
        history_dir,
        spark.createDataFrame(
            metrics, "experiment string, run_id string, key string, step int, value double, logged_at timestamp"
        ),
        spark.createDataFrame(params, "experiment string, run_id string, key string, value string"),
    )
