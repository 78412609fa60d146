"""Model jobs: train, evaluate, compare, promote, save, reload and score.

Only bounded results reach the Spark driver here: a handful of AUC values,
one champion row and the small run-history rows of the new run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.stats import student_t_two_sided
from cardwatch.ml import demand, tuning, walk_forward
from cardwatch.ml import fraud as fm
from cardwatch.operators import evaluation, runs
from cardwatch.operators import requests as rq
from cardwatch.operators.monitoring import tag_periods
from cardwatch.operators.sampling import split_part
from cardwatch.operators.transactions import base_transactions, with_hour
from cardwatch.plans import monitoring
from cardwatch.plans.fraud import with_known_rates
from cardwatch.plans.service import score_requests
from cardwatch.schemas import MODEL_FEATURES
from cardwatch.session import new_work_dir, path_exists
from cardwatch.sources.tables import read_table

EXPERIMENT = "fraud-scoring"


def base_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_transactions(read_table(spark, base_dir, "card_tx"))


def train_fraud_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the training part with converging settings and score the test rows."""
    trained = fm.train_fraud_classifier(base_rows(spark, base_dir))
    return _score_test(trained).select("transaction_id", "probability", "prediction")


def _score_test(trained: fm.TrainedFraudModel) -> DataFrame:
    return fm.apply_classifier(trained.scorer.model, trained.test)


def lr_reference_preset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy preset (one iteration, regularisation 0.2, mixing 0.8), scored on the test rows."""
    trained = fm.train_fraud_classifier(base_rows(spark, base_dir), fm.REFERENCE_PRESET)
    return _score_test(trained).select("transaction_id", "probability", "prediction")


def summarise_training(trained: fm.TrainedFraudModel) -> DataFrame:
    """Rows fitted (copies counted), accuracy and AUC on the training rows."""
    scored = fm.apply_classifier(trained.scorer.model, trained.train)
    counts = scored.agg(
        F.sum("copies").cast("bigint").alias("train_rows"),
        (F.sum(F.when(F.col("prediction") == F.col("tx_fraud"), F.col("copies")).otherwise(0)) / F.sum("copies")).alias(
            "accuracy"
        ),
    )
    auc = evaluation.roc_auc(scored, "probability", "tx_fraud", weight="copies").select("auc").scalar()
    return counts.select("train_rows", "accuracy", auc.alias("train_auc"))


def training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarise_training(fm.train_fraud_classifier(base_rows(spark, base_dir)))


def model_round_trip(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, score, save the whole scoring pipeline, load it in a new session and score again."""
    model_dir = model_dir or new_work_dir(spark, "fraud-model")
    base = base_rows(spark, base_dir)
    trained = fm.train_fraud_classifier(base)
    before = trained.scorer.transform(base).select("transaction_id", F.col("probability").alias("probability_before"))
    before.write.mode("overwrite").parquet(f"{model_dir}/scores_before")
    trained.scorer.save(f"{model_dir}/scorer")
    trained.release()

    other = spark.newSession()
    loaded = fm.FraudScorer.load(other, f"{model_dir}/scorer")
    after = loaded.transform(base_rows(other, base_dir)).select(
        "transaction_id", F.col("probability").alias("probability_after")
    )
    return other.read.parquet(f"{model_dir}/scores_before").join(after, "transaction_id", "full")


def _history(spark: SparkSession, base_dir: str, history_dir: str) -> DataFrame:
    metrics = read_table(spark, base_dir, "run_metrics")
    if not path_exists(spark, f"{history_dir}/run_metrics"):
        return metrics
    return metrics.unionByName(spark.read.parquet(f"{history_dir}/run_metrics").select(*metrics.columns))


def run_fraud_training(
    spark: SparkSession,
    base_dir: str,
    work_dir: str,
    experiment: str = EXPERIMENT,
    settings: fm.LRSettings = fm.CONVERGING,
    alpha: float = 0.05,
) -> DataFrame:
    """The whole training job for one new run; returns its decision row.

    Clean and split, fit on the training part, evaluate on the test part by
    exact AUC and five bootstrap replicates, compare with the best earlier run
    of the experiment, log the run and save the model (as champion only when
    promoted).
    """
    run_id = uuid.uuid4().hex
    history = _history(spark, base_dir, work_dir).where(F.col("experiment") == experiment)
    trained = fm.train_fraud_classifier(base_rows(spark, base_dir), settings)
    # The test scores feed several evaluations; keep them instead of rescoring each time.
    scored_test = _score_test(trained).persist(StorageLevel.MEMORY_AND_DISK)
    test_auc = evaluation.roc_auc(scored_test, "probability").select("auc").first()["auc"]
    boot = evaluation.bootstrap_auc(scored_test, "probability").orderBy("replicate").collect()
    # A replicate without rows of both classes has no AUC.
    aucs = [r["auc"] for r in boot if r["auc"] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None

    champ = runs.best_run(history).first()
    p_value, promoted, champion_id = None, True, None
    if mean is None:
        promoted = False
    elif champ is not None:
        champion_id = champ["run_id"]
        reps = [
            r["value"]
            for r in runs.replicate_values(history.where(F.col("run_id") == champion_id)).collect()
        ]
        n1, n2 = len(aucs), len(reps)
        if n1 + n2 - 2 >= 1:
            m1, m2 = mean, (sum(reps) / n2 if n2 else float("nan"))
            ss = sum((a - m1) ** 2 for a in aucs) + sum((b - m2) ** 2 for b in reps)
            s2 = ss / (n1 + n2 - 2)
            if n2 and s2 > 0:
                t = (m1 - m2) / (s2 * (1 / n1 + 1 / n2)) ** 0.5
                p_value = student_t_two_sided(t, n1 + n2 - 2)
        promoted = bool(p_value is not None and mean > champ["roc_auc_mean"] and p_value < alpha)

    summary = summarise_training(trained).first()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metric_rows = [
        ("accuracy_trainingSummary", 0, summary["accuracy"]),
        ("areaUnderROC_trainingSummary", 0, summary["train_auc"]),
        *[("roc_auc", i, a) for i, a in enumerate(aucs)],
        ("roc_auc_mean", 0, mean),
    ]
    metric_rows = [(key, step, float(value)) for key, step, value in metric_rows if value is not None]
    if p_value is not None:
        metric_rows.append(("p-value", 0, float(p_value)))
    metrics = spark.createDataFrame(
        [(experiment, run_id, k, s, v, now) for k, s, v in metric_rows],
        "experiment string, run_id string, key string, step int, value double, logged_at timestamp",
    )
    params = spark.createDataFrame(
        [
            (experiment, run_id, "optimal_regParam", str(settings.reg_param)),
            (experiment, run_id, "optimal_elasticNetParam", str(settings.elastic_net_param)),
        ],
        "experiment string, run_id string, key string, value string",
    )
    runs.log_run(work_dir, metrics, params)
    trained.scorer.save(f"{work_dir}/models/{run_id}")
    if promoted:
        trained.scorer.save(f"{work_dir}/champion")
    scored_test.unpersist()
    trained.release()
    return spark.createDataFrame(
        [(run_id, test_auc, mean, champion_id, p_value, promoted)],
        "run_id string, test_auc double, roc_auc_mean double, champion_run_id string, p_value double, promoted boolean",
    )


def train_fraud_model(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_fraud_training(spark, base_dir, work_dir or new_work_dir(spark, "fraud-training"))


def score_requests_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score validated requests with the classifier saved in ``model_dir``, on their four given features.

    Where none is saved yet, one is trained and saved first.
    """
    model_dir = model_dir or new_work_dir(spark, "request-model")
    if not path_exists(spark, f"{model_dir}/pipeline"):
        trained = fm.train_fraud_classifier(base_rows(spark, base_dir))
        trained.scorer.save(model_dir)
        trained.release()
    model = PipelineModel.load(f"{model_dir}/pipeline")
    checked = rq.validate_requests(score_requests(spark, base_dir))
    valid = fm.apply_classifier(model, checked.where(F.col("error").isNull()))
    invalid = checked.where(F.col("error").isNotNull()).withColumn("prediction", F.lit(None).cast("int"))
    return valid.select("request_id", F.col("prediction").alias("pred"), "error").unionByName(
        invalid.select("request_id", F.col("prediction").alias("pred"), "error")
    )


CANDIDATES = [fm.LRSettings(reg_param=r, elastic_net_param=e) for r in (0.01, 0.05, 0.1, 0.2) for e in (0.0, 0.5, 0.8)]


def tune_fraud_model(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Choose the regularisation by cross-validation on the training part, then refit, test and save the best model.

    One row per candidate; each is logged as a tracked run.  The highest mean
    AUC wins, ties by higher regularisation, then higher mixing.
    """
    work_dir = work_dir or new_work_dir(spark, "fraud-tuning")
    base = base_rows(spark, base_dir)
    train = fm.split(base).where(F.col("part") == "train").drop("part")
    aucs = tuning.cross_validate(train, CANDIDATES).groupBy("candidate").agg(F.avg("auc").alias("auc")).collect()
    mean = {row["candidate"]: row["auc"] for row in aucs}
    measured = [(c.reg_param, c.elastic_net_param, mean.get(i)) for i, c in enumerate(CANDIDATES)]
    runs.log_new_runs(
        spark,
        work_dir,
        EXPERIMENT,
        [({"optimal_regParam": r, "optimal_elasticNetParam": e}, {"mean_auc": auc}) for r, e, auc in measured],
    )
    best = max(measured, key=lambda m: (m[2] is not None, m[2] or 0.0, m[0], m[1]))
    trained = fm.train_fraud_classifier(base, fm.LRSettings(reg_param=best[0], elastic_net_param=best[1]))
    trained.scorer.save(f"{work_dir}/model")
    test_auc = evaluation.roc_auc(_score_test(trained), "probability").first()["auc"]
    trained.release()
    return spark.createDataFrame(
        [(*m, m is best, test_auc if m is best else None) for m in measured],
        "reg_param double, elastic_net_param double, mean_auc double, chosen boolean, test_auc double",
    )


def _monthly_models(spark: SparkSession, base_dir: str) -> walk_forward.WalkForward:
    """One model for each month after the first, on terminal rates known on each row's day."""
    rows = with_known_rates(base_rows(spark, base_dir)).where(F.col("tx_fraud").isin(0, 1))
    features = with_hour(rows).withColumnRenamed("known_percent", "percent_fraud_on_terminal")
    return walk_forward.walk_forward(features.select("tx_datetime", *MODEL_FEATURES, "tx_fraud"))


def backtest_fraud_model(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """How well a model trained on all earlier months does in each month; each is logged as a tracked run."""
    work_dir = work_dir or new_work_dir(spark, "fraud-backtest")
    walked = _monthly_models(spark, base_dir)
    scored = walked.scored().persist(StorageLevel.MEMORY_AND_DISK)
    aucs = {row["month"]: row["auc"] for row in evaluation.roc_auc(scored, "probability", group_cols=["month"]).collect()}
    counts = {row["month"]: row for row in evaluation.confusion_metrics(scored, group_cols=["month"]).collect()}
    scored.unpersist()
    measures = []
    for judged in walked.months:
        row = counts.get(judged.month)
        rates = (row["f1"], row["false_positive_rate"]) if row else (None, None)
        measures.append((judged.month, judged.train_rows, judged.test_rows, judged.test_fraud, aucs.get(judged.month), *rates))
    names = ["month", "train_rows", "test_rows", "test_fraud", "auc", "f1", "false_positive_rate"]
    if measures:
        runs.log_new_runs(spark, work_dir, EXPERIMENT, [({"month": m[0]}, dict(zip(names[1:], m[1:]))) for m in measures])
    return spark.createDataFrame(
        measures,
        "month string, train_rows long, test_rows long, test_fraud long, auc double, f1 double, false_positive_rate double",
    )


def estimate_fraud_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money lost to fraud per month: without control, with a plain limit on the amount, and with the model.

    Both limits are the lowest that would have declined at most 5% of the
    legitimate payments of earlier months.
    """
    walked = _monthly_models(spark, base_dir)
    judged = spark.createDataFrame(
        [(m.month, m.model is not None) for m in walked.months], "month string, has_model boolean"
    )
    earlier = walked.rows.select(F.col("month").alias("seen"), "tx_amount", "tx_fraud").join(judged, F.expr("seen < month"))
    amount_limit = evaluation.lowest_limit(earlier, "tx_amount", ["month"]).withColumnRenamed("limit", "amount_limit")
    model_limit = evaluation.lowest_limit(walked.scored(earlier=True), "probability", ["month"])
    model_limit = model_limit.withColumnRenamed("limit", "model_limit")

    unscored = walked.rows.select("month", "tx_amount", "tx_fraud").join(judged.where("not has_model"), "month").drop("has_model")
    scored = walked.scored().drop("prediction").unionByName(unscored, allowMissingColumns=True)
    rows = scored.join(amount_limit, "month", "left").join(model_limit, "month", "left").join(judged, "month")
    fraud, legitimate = F.col("tx_fraud") == 1, F.col("tx_fraud") == 0

    def outcome(name: str, value: str) -> list:
        declined = F.coalesce(F.col(value) >= F.col(f"{name}_limit"), F.lit(False))
        share = F.try_divide(F.count_if(legitimate & declined), F.count_if(legitimate))
        lost = F.sum(F.when(fraud & ~declined, F.col("tx_amount")).otherwise(0.0))
        return [share.alias(f"{name}_false_declines"), lost.alias(f"{name}_lost")]

    by_month = rows.groupBy("month", "has_model").agg(
        F.sum(F.when(fraud, F.col("tx_amount")).otherwise(0.0)).alias("fraud_amount"),
        F.first("amount_limit").alias("amount_limit"),
        *outcome("amount", "tx_amount"),
        *outcome("model", "probability"),
    )
    with_model = lambda name: F.when(F.col("has_model"), F.col(name)).alias(name)
    return by_month.select(
        "month", "fraud_amount", "amount_limit", "amount_false_declines", "amount_lost",
        with_model("model_false_declines"), with_model("model_lost"),
    )


DEMAND_SPLIT_SEED = 0
DEMAND_TRAIN_FRACTION = 0.7


def train_demand_forecaster(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Validate a 50-tree forest on a 70/30 split of the baseline, refit on all of it, predict every period."""
    work_dir = work_dir or new_work_dir(spark, "demand-forecaster")
    rows = demand.usable(monitoring.demand_rows(spark, base_dir))
    baseline = tag_periods(rows, monitoring.PERIODS[:1], "dteday").drop("period")
    key = F.concat_ws(":", "station_id", "dteday", "hr")
    parts = baseline.withColumn("part", split_part(key, DEMAND_SPLIT_SEED, DEMAND_TRAIN_FRACTION))
    probe = demand.fit(parts.where(F.col("part") == "train"))
    held_out = demand.predict(probe, parts.where(F.col("part") == "test"))
    err = F.col("prediction") - F.col("cnt")
    held_out.agg(
        F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")
    ).write.mode("overwrite").parquet(f"{work_dir}/validation")
    model = demand.fit(baseline)
    model.write().overwrite().save(f"{work_dir}/model")
    in_any = tag_periods(rows, monitoring.PERIODS, "dteday").select(*rows.columns).dropDuplicates(
        ["station_id", "dteday", "hr"]
    )
    return demand.predict(model, in_any).select("station_id", "dteday", "hr", "prediction")


def refresh_demand_forecaster(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Before each batch, retrain the forecaster on all earlier days and compare it with the deployed forecasts.

    One row per batch with deployed forecasts; each is logged as a tracked run
    in ``run-history``.  A model with the lower mean absolute error is saved
    as ``models/BATCH``.
    """
    work_dir = work_dir or new_work_dir(spark, "demand-refresh")
    features = [*demand.NUMERICAL, *demand.CATEGORICAL, "station_id"]
    rows = demand.usable(monitoring.demand_rows(spark, base_dir), features).persist(StorageLevel.MEMORY_AND_DISK)
    mean_error = lambda column: F.avg(F.abs(F.col(column) - F.col("cnt")))
    measured = []
    for batch in monitoring.PERIODS[1:]:
        train = rows.where(F.col("dteday") < batch.begin)
        test = rows.where(F.col("dteday").between(batch.begin, batch.end) & F.col("forecast_cnt").isNotNull())
        train_rows = train.count()
        test_rows, deployed = test.agg(F.count("*"), mean_error("forecast_cnt")).first()
        if not test_rows:
            continue
        retrained, replace = None, False
        if train_rows:
            model = demand.fit(train, by_station=True)
            retrained = demand.predict(model, test).agg(mean_error("prediction")).first()[0]
            replace = retrained < deployed
            if replace:
                model.write().overwrite().save(f"{work_dir}/models/{batch.name}")
        measured.append((batch, train_rows, test_rows, deployed, retrained, replace))
    rows.unpersist()
    if measured:
        logged = [
            ({"begin": b.begin, "end": b.end}, {"deployed_mae": deployed, "retrained_mae": retrained})
            for b, _, _, deployed, retrained, _ in measured
        ]
        runs.log_new_runs(spark, f"{work_dir}/run-history", "demand-forecaster", logged)
    return spark.createDataFrame(
        [(m[0].name, *m[1:]) for m in measured],
        "batch string, train_rows long, test_rows long, deployed_mae double, retrained_mae double, replace boolean",
    )
