"""Model jobs: held-out quality, save and load equality, promotion and the forecaster."""

import pytest
from pyspark.sql import functions as F

from cardwatch.ml import demand
from cardwatch.plans import models, monitoring
from cardwatch.plans import fraud as fraud_plans
from tests.conftest import data_dir


def test_reference_preset_runs(spark, sf001):
    out = models.lr_reference_preset(spark, sf001)
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_training_summary_counts_copies(spark, sf001):
    row = models.training_summary(spark, sf001).first()
    oversampled = fraud_plans.leakage_free_training_set(spark, sf001).where(F.col("part") == "train").count()
    assert row["train_rows"] == oversampled
    assert 0 <= row["accuracy"] <= 1 and 0.5 <= row["train_auc"] <= 1


def test_round_trip_scores_identical(spark, sf001, tmp_path):
    out = models.model_round_trip(spark, sf001, str(tmp_path))
    rows = out.collect()
    assert rows and all(r["probability_before"] == r["probability_after"] for r in rows)
    assert all(0 <= r["probability_after"] <= 1 for r in rows)


@pytest.fixture(scope="module")
def backtest(spark, sf001, tmp_path_factory):
    work = tmp_path_factory.mktemp("backtest")
    return work, models.backtest_fraud_model(spark, sf001, str(work)).toPandas()


def test_later_months_do_not_change_a_backtest(spark, sf001, backtest, tmp_path):
    base = fraud_plans.card_tx(spark, sf001).where("tx_datetime is null or tx_datetime < '2024-05-01'")
    base.write.parquet(str(tmp_path / "card_tx.parquet"))
    again = models.backtest_fraud_model(spark, str(tmp_path), str(tmp_path / "w")).toPandas()
    expected = backtest[1].iloc[: len(again)]
    assert list(again["month"]) == ["2024-04"]
    assert again["auc"].to_list() == pytest.approx(expected["auc"].to_list(), abs=1e-6)
    assert again["test_rows"].to_list() == expected["test_rows"].to_list()


def test_losses_by_hand_for_the_amount_rule(spark, sf001):
    found = models.estimate_fraud_losses(spark, sf001).toPandas().set_index("month")
    base = models.base_rows(spark, sf001).where("tx_fraud in (0, 1)").toPandas()
    month = base["tx_datetime"].dt.strftime("%Y-%m")
    assert sorted(found.index) == sorted(month.unique())[1:]
    for name, row in found.iterrows():
        earlier, own = base[month < name], base[month == name]
        legitimate = earlier["tx_amount"][earlier["tx_fraud"] == 0]
        limit = min(v for v in earlier["tx_amount"].unique() if (legitimate >= v).mean() <= 0.05)
        fraud = own["tx_amount"][own["tx_fraud"] == 1]
        declined = own["tx_amount"][own["tx_fraud"] == 0] >= limit
        assert row["amount_limit"] == limit
        assert row["fraud_amount"] == pytest.approx(fraud.sum()) and row["amount_lost"] == pytest.approx(fraud[fraud < limit].sum())
        assert row["amount_false_declines"] == pytest.approx(declined.mean())
        assert 0 <= row["model_lost"] <= row["fraud_amount"] and row["model_false_declines"] < 0.2


def test_models_need_both_classes(spark):
    from cardwatch.ml.walk_forward import walk_forward

    rows = spark.sql(
        "select timestamp_seconds(1709300000 + id * 864000) as tx_datetime, id as terminal_id, 1 as hour_tx_datetime,"
        " double(id) as tx_amount, 0.0 as percent_fraud_on_terminal, 0L as tx_fraud from range(8)"
    )
    walked = walk_forward(rows)
    assert [m.model for m in walked.months] == [None] * len(walked.months) and walked.scored().isEmpty()


def test_forecaster_quality(spark, sf001, tmp_path):
    pred = models.train_demand_forecaster(spark, sf001, str(tmp_path))
    assert pred.where(F.col("prediction") < 0).count() == 0
    assert (tmp_path / "model").exists() and spark.read.parquet(str(tmp_path / "validation")).count() == 1
    rows = monitoring.tagged(spark, sf001)
    from cardwatch.ml import demand

    kept = demand.usable(rows)
    base = kept.where(F.col("period") == "baseline").groupBy("hr", "workingday").agg(F.avg("cnt").alias("naive"))
    b1 = kept.where(F.col("period") == "batch_1").join(pred, ["station_id", "dteday", "hr"]).join(
        base, ["hr", "workingday"], "left"
    )
    m = b1.agg(
        F.avg(F.abs(F.col("prediction") - F.col("cnt"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("cnt"))).alias("naive"),
    ).first()
    assert m["model"] <= 1.1 * m["naive"]


def test_refreshed_forecaster(spark, tmp_path):
    found = {r["batch"]: r for r in models.refresh_demand_forecaster(spark, data_dir("sf0.1"), str(tmp_path)).collect()}
    rows = demand.usable(monitoring.demand_rows(spark, data_dir("sf0.1"))).toPandas()
    assert set(found) == set(monitoring.BATCHES)
    for batch in monitoring.PERIODS[1:]:
        row = found[batch.name]
        train = rows[rows["dteday"] < batch.begin]
        test = rows[(rows["dteday"] >= batch.begin) & (rows["dteday"] <= batch.end) & rows["forecast_cnt"].notna()]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["deployed_mae"] == pytest.approx((test["forecast_cnt"] - test["cnt"]).abs().mean())
        # Better than, or close to, the mean demand at the same hour of the same kind of day.
        means = train.groupby(["hr", "workingday"])["cnt"].mean().rename("mean_cnt").reset_index()
        plain = test.merge(means, on=["hr", "workingday"], how="left")
        assert row["retrained_mae"] <= 1.1 * (plain["mean_cnt"] - plain["cnt"]).abs().mean()
        assert row["replace"] == (row["retrained_mae"] < row["deployed_mae"])
        assert (tmp_path / "models" / batch.name).exists() == row["replace"]
    assert spark.read.parquet(f"{tmp_path}/run-history/run_params").count() == 2 * len(found)


def test_refresh_ignores_later_rows(spark, tmp_path):
    """Only what is known before a batch begins can change its forecasts."""
    rows = monitoring.demand_rows(spark, data_dir("sf0.01"))
    second = monitoring.PERIODS[2]
    # Demand from the second batch on is made up; forecasts of the first must stay, and its own numbers with them.
    changed = rows.withColumn("cnt", F.when(F.col("dteday") > monitoring.PERIODS[1].end, F.lit(5)).otherwise(F.col("cnt")))
    found = []
    for name, table in (("given", rows), ("changed", changed)):
        table.write.parquet(f"{tmp_path}/{name}/demand_hourly.parquet")
        out = models.refresh_demand_forecaster(spark, f"{tmp_path}/{name}").collect()
        found.append({r["batch"]: r for r in out})
    assert found[0]["batch_1"] == found[1]["batch_1"]
    assert found[0][second.name]["train_rows"] == found[1][second.name]["train_rows"]


def test_forest_is_trained_on_few_partitions(spark):
    rows = spark.range(1000).repartition(200)
    packed = demand.in_few_parts(rows)
    assert packed.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(r["id"] for r in packed.collect()) == list(range(1000))
