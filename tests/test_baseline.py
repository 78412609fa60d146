"""Drift of batches against a stored baseline, compared with distances computed from whole samples."""

import numpy as np
import pandas as pd
import pytest

from cardwatch.operators import baseline
from cardwatch.plans import fraud, streams
from cardwatch.streaming import jobs


def _distance(current, reference):
    """The area between both empirical distribution functions, over the reference's deviation."""
    grid = np.unique(np.concatenate([current, reference]))
    share = lambda sample: np.searchsorted(np.sort(sample), grid[:-1], side="right") / len(sample)
    return np.sum(np.abs(share(current) - share(reference)) * np.diff(grid)) / np.std(reference)


def test_equals_distances_of_whole_samples(spark, tmp_path):
    rng = np.random.default_rng(5)
    reference = np.round(rng.normal(50, 9, 700), 1)
    batches = {
        "same": reference,
        "shifted": reference + 3.25,
        "few": np.array([50.0, 50.0, 51.0]),
        "one": np.array([48.3]),
        "below": np.array([-5.0, -4.0]),
        "above": np.array([500.0, 900.0, 900.0]),
        "wide": np.round(rng.normal(50, 40, 300), 1),
        "around": np.array([-100.0, 1000.0]),
    }
    flat = 0.1
    stored = [(float(v), flat, None) for v in reference] + [(None, flat, None), (float("nan"), flat, None)]
    stored = spark.createDataFrame(stored, "x double, flat double, none double")
    baseline.save_baseline(stored, ["x", "flat", "none"], f"{tmp_path}/base")
    rows = [(name, float(v), float(v), float(v)) for name, sample in batches.items() for v in sample]
    rows += [("few", float("nan"), None, None)]
    current = spark.createDataFrame(rows, "batch string, x double, flat double, none double")
    found = baseline.wasserstein_from_baseline(spark, f"{tmp_path}/base", current, ["x", "flat", "none"]).collect()
    assert len(found) == 3 * len(batches)
    for row in found:
        sample = batches[row["batch"]]
        assert row["n"] == len(sample)
        if row["column_name"] == "x":
            assert row["score"] == pytest.approx(_distance(sample, reference), rel=1e-9, abs=1e-12), row
        else:
            assert row["score"] is None


def test_weekly_stream_drift(spark, sf001, tmp_path):
    work = str(tmp_path)
    found = streams.monitor_scoring_stream(spark, sf001, work).toPandas().set_index(["week", "feature"])
    base = fraud.base_rows(spark, sf001).toPandas()
    rates = fraud.terminal_fraud_profile(spark, sf001).toPandas().set_index("terminal_id")["percent_fraud_on_terminal"]
    kept = jobs.kept_messages(spark, f"{work}/out").toPandas()
    kept["week"] = (kept["timestamp"].dt.normalize() - pd.to_timedelta(kept["timestamp"].dt.weekday, unit="D")).dt.date
    for rows in (base, kept):
        rows["hour_tx_datetime"] = rows["tx_datetime"].dt.hour
        rows["percent_fraud_on_terminal"] = rows["terminal_id"].map(rates).astype(float).fillna(0.0).round(2)
    assert len(found) == 4 * kept["week"].nunique()
    for (week, feature), row in found.iterrows():
        sample = kept.loc[kept["week"] == week, feature].astype(float).to_numpy()
        assert row["n"] == len(sample)
        assert row["score"] == pytest.approx(_distance(sample, base[feature].astype(float).to_numpy()), rel=1e-9)
        assert row["drifted"] == (row["score"] >= 0.1)

    # A second run finds nothing new: the same result, and no week is logged twice.
    again = streams.monitor_scoring_stream(spark, sf001, work).toPandas().set_index(["week", "feature"])
    pd.testing.assert_frame_equal(again.sort_index(), found.sort_index())
    logged = spark.read.parquet(f"{work}/run-history/run_metrics")
    assert logged.count() == 2 * kept["week"].nunique() == spark.read.parquet(f"{work}/run-history/run_params").count()
