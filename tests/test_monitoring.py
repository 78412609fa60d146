"""Demand monitoring: periods, quality, error analysis and drift tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardwatch.operators import drift
from cardwatch.plans import monitoring
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (monitoring.assign_batches, monitoring.ASSIGN_BATCHES_SQL, None),
    (monitoring.regression_quality, monitoring.REGRESSION_QUALITY_SQL, None),
    (monitoring.error_over_time, monitoring.ERROR_OVER_TIME_SQL, None),
    (monitoring.error_distribution, monitoring.ERROR_DISTRIBUTION_SQL, None),
    (monitoring.error_normality, monitoring.ERROR_NORMALITY_SQL, None),
    (monitoring.error_bias, monitoring.ERROR_BIAS_SQL, None),
    (monitoring.drift_ks, monitoring.DRIFT_KS_SQL, ["p_value", "drifted"]),
    (monitoring.drift_categorical, monitoring.DRIFT_CATEGORICAL_SQL, ["p_value", "drifted"]),
    (monitoring.drift_distance, monitoring.DRIFT_DISTANCE_SQL, None),
    (monitoring.transaction_drift, monitoring.TRANSACTION_DRIFT_SQL, None),
]


@pytest.mark.parametrize("job,sql,skip", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, skip, scale):
    folder = data_dir(scale)
    out = job(spark, folder)
    if skip:
        out = out.drop(*skip)
    assert_matches(out, sql, folder, rel=1e-7, abs_tol=1e-9)


def _ad_brute(x, y):
    """Midrank k-sample A² for two samples, straight from the definition."""
    pooled = np.concatenate([x, y])
    n_all = len(pooled)
    total = 0.0
    for sample in (x, y):
        ni = len(sample)
        inner = 0.0
        for z in np.unique(pooled):
            l = np.sum(pooled == z)
            b = np.sum(pooled < z) + l / 2.0
            m = np.sum(sample < z) + np.sum(sample == z) / 2.0
            inner += l * (n_all * m - ni * b) ** 2 / (b * (n_all - b) - n_all * l / 4.0)
        total += inner / ni
    return (n_all - 1) / n_all**2 * total


def test_no_drift_against_itself(spark):
    rng = np.random.default_rng(3)
    # Identical samples made up for the test.
    vals = [float(v) for v in np.round(rng.normal(size=400), 2)]
    df = spark.createDataFrame([("baseline", v) for v in vals] + [("batch_1", v) for v in vals], "period string, v double")
    counts = drift.value_counts(df, ["v"], "baseline", ["batch_1"])
    ks = drift.ks_test(counts, ["batch_1"], ["v"]).first()
    assert ks["statistic"] == 0.0 and ks["p_value"] == 1.0 and not ks["drifted"]
    ws = drift.wasserstein_normed(counts, ["batch_1"], ["v"]).first()
    assert ws["score"] == 0.0


def test_shift_is_flagged(spark):
    rng = np.random.default_rng(5)
    base = [("baseline", float(v)) for v in rng.normal(size=500)]
    cur = [("batch_1", float(v)) for v in rng.normal(2.0, 1, size=500)]
    counts = drift.value_counts(spark.createDataFrame(base + cur, "period string, v double"), ["v"], "baseline", ["batch_1"])
    assert drift.ks_test(counts, ["batch_1"], ["v"]).first()["drifted"]
    assert drift.wasserstein_normed(counts, ["batch_1"], ["v"]).first()["score"] > 1.5


def test_dataset_drift_counts_columns(spark, sf001):
    out = monitoring.dataset_drift(spark, sf001).collect()
    assert sorted(r["batch"] for r in out) == ["batch_1", "batch_2", "batch_3"]
    for r in out:
        assert r["n_columns"] == 9 and 0 <= r["n_drifted"] <= 9
        assert r["dataset_drift"] == (r["drift_share"] >= 0.5)


def test_monitor_batches_logs_runs(spark, sf001, tmp_path):
    out = monitoring.monitor_demand_batches(spark, sf001, str(tmp_path))
    rows = {r["batch"]: r for r in out.collect()}
    assert set(rows) == {"batch_1", "batch_2", "batch_3"}
    assert rows["batch_2"]["begin"] == "2024-04-30 00:00:00" and rows["batch_2"]["end"] == "2024-05-31 23:00:00"
    quality = {r["period"]: r for r in monitoring.regression_quality(spark, sf001).collect()}
    for b, r in rows.items():
        assert r["me"] == round(quality[b]["me"], 3) or abs(r["me"] - quality[b]["me"]) <= 0.0005
    metrics = spark.read.parquet(str(tmp_path / "run_metrics"))
    assert metrics.count() == 9
    assert spark.read.parquet(str(tmp_path / "run_params")).count() == 6
    ad = monitoring.drift_anderson(spark, sf001)
    share = {r["batch"]: r["s"] for r in ad.groupBy("batch").agg(F.avg(F.col("drifted").cast("double")).alias("s")).collect()}
    for b, r in rows.items():
        assert abs(r["drift_share"] - share[b]) < 0.0006


def test_custom_test_respects_allowed_types(spark, sf001):
    out = monitoring.custom_drift_test(spark, sf001).collect()
    assert {r["column_name"] for r in out} == set(monitoring.NUMERIC)
    for r in out:
        assert r["drifted"] == (r["score"] is not None and r["score"] < monitoring.MONITOR_THRESHOLD)


def test_dataset_drift_follows_per_column_tests(spark, sf001):
    rows = monitoring.tagged(spark, sf001)
    base_rows = rows.where(F.col("period") == "baseline").count()
    out = {r["batch"]: r["n_drifted"] for r in monitoring.dataset_drift(spark, sf001).collect()}
    counts = monitoring.counts(spark, sf001, monitoring.NUMERIC)
    ref_values = {
        r["column_name"]: r["k"]
        for r in counts.where(F.col("n_ref") > 0).groupBy("column_name").agg(F.countDistinct("value").alias("k")).collect()
    }
    if base_rows > 1000:
        per = drift.distance_drift(counts, monitoring.BATCHES, monitoring.NUMERIC, monitoring.NUMERIC).collect()
        chosen = [
            r for r in per
            if (r["method"] == "wasserstein") == (ref_values.get(r["column_name"], 0) > 5)
        ]
    else:
        ks = drift.ks_test(counts, monitoring.BATCHES, monitoring.NUMERIC).collect()
        cat = drift.categorical_test(counts, monitoring.BATCHES, monitoring.NUMERIC).collect()
        chosen = [r for r in ks if ref_values.get(r["column_name"], 0) > 5] + [
            r for r in cat if ref_values.get(r["column_name"], 0) <= 5
        ]
    expected = {}
    for r in chosen:
        expected[r["batch"]] = expected.get(r["batch"], 0) + int(bool(r["drifted"]))
    assert out == {b: expected.get(b, 0) for b in monitoring.BATCHES}


@pytest.mark.parametrize("baseline, current", [([1.0, 2.0, 2.0], [None]), ([None], [1.0, 2.0, 2.0]), ([None], [None])])
def test_a_column_without_values_has_no_drift(spark, baseline, current):
    rows = [("base", v) for v in baseline] + [("late", v) for v in current]
    counts = drift.value_counts(spark.createDataFrame(rows, "period string, x double"), ["x"], "base", ["late", "absent"])
    batches = ["late", "absent"]
    results = [
        drift.ks_test(counts, batches, ["x"]),
        drift.categorical_test(counts, batches, ["x"]),
        drift.anderson_darling(counts, batches, ["x"]),
        drift.distance_drift(counts, batches, ["x"], []).withColumnRenamed("score", "statistic"),
        drift.distance_drift(counts, batches, [], ["x"]).withColumnRenamed("score", "statistic"),
    ]
    for result in results:
        assert sorted((r["batch"], r["statistic"], r["drifted"]) for r in result.collect()) == [
            ("absent", None, False),
            ("late", None, False),
        ]
