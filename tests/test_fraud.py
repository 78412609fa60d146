"""Fraud-table jobs against their DuckDB statements, on the regular and the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import compromise, spending, terminals
from cardwatch.plans import fraud
from tests.oracle import assert_matches

CASES = [
    (fraud.top_risky_terminals, fraud.TOP_RISKY_TERMINALS_SQL),
    (fraud.terminal_fraud_profile, fraud.TERMINAL_FRAUD_PROFILE_SQL),
    (fraud.drop_incomplete, fraud.DROP_INCOMPLETE_SQL),
    (fraud.dedupe_transactions, fraud.DEDUPE_TRANSACTIONS_SQL),
    (fraud.filter_valid, fraud.FILTER_VALID_SQL),
    (fraud.repair_transactions, fraud.REPAIR_TRANSACTIONS_SQL),
    (fraud.enrich_terminal_risk, fraud.ENRICH_TERMINAL_RISK_SQL),
    (fraud.training_view, fraud.TRAINING_VIEW_SQL),
    (fraud.class_balance, fraud.CLASS_BALANCE_SQL),
    (fraud.oversample_fraud, fraud.OVERSAMPLE_FRAUD_SQL),
    (fraud.train_test_split, fraud.TRAIN_TEST_SPLIT_SQL),
    (fraud.score_fixed_coefficients, fraud.SCORE_FIXED_COEFFICIENTS_SQL),
    (fraud.roc_auc, fraud.ROC_AUC_SQL),
    (fraud.confusion_metrics, fraud.CONFUSION_METRICS_SQL),
    (fraud.daily_fraud_rate, fraud.DAILY_FRAUD_RATE_SQL),
    (fraud.leakage_free_training_set, fraud.LEAKAGE_FREE_TRAINING_SET_SQL),
    (fraud.customer_spending_features, fraud.CUSTOMER_SPENDING_FEATURES_SQL),
    (fraud.choose_decision_threshold, fraud.CHOOSE_DECISION_THRESHOLD_SQL),
    (fraud.trace_compromise_points, fraud.TRACE_COMPROMISE_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_matches(job(spark, folder), sql, folder, rel=1e-6, abs_tol=1e-6)


def test_top_risky_has_twenty_ranked_rows(spark, sf001):
    out = fraud.top_risky_terminals(spark, sf001).collect()
    assert [r["rank"] for r in out] == list(range(1, 21))


def test_profile_laws(spark, sf001):
    prof = fraud.terminal_fraud_profile(spark, sf001)
    bad = prof.where(F.col("cnt_fraud_transactions_on_terminal_id") > F.col("cnt_transactions_on_terminal_id"))
    assert bad.count() == 0
    # The profile does not depend on partitioning.
    base = fraud.base_rows(spark, sf001).repartition(3, "customer_id")
    from cardwatch.operators.terminals import terminal_fraud_profile

    again = terminal_fraud_profile(base).select(*prof.columns)
    assert sorted(again.collect()) == sorted(prof.collect())


def test_profile_history_uses_only_earlier_days(spark):
    day = lambda d, hour=0: dt.datetime(2024, 3, d, hour)
    rows = [(1, day(1, 23), 0), (1, day(2), 1), (1, day(2, 5), 0), (2, day(5), 0)]
    tx = spark.createDataFrame(rows, "terminal_id long, tx_datetime timestamp, tx_fraud long")
    found = {(r["terminal_id"], r["day"].day): tuple(r)[2:] for r in terminals.terminal_profile_history(tx, 2).collect()}
    assert {k: v[:2] for k, v in found.items()} == {(1, 2): (1, None), (1, 3): (3, 1), (1, 4): (2, 1), (2, 6): (1, None)}
    assert found[1, 4][2] == 50 and found[2, 6][2] is None


def test_long_profile_history_ends_in_the_whole_profile(spark, sf001):
    history = fraud.terminal_profile_history(spark, sf001)
    assert history.groupBy("terminal_id", "day").count().where("count > 1").isEmpty()
    base = fraud.base_rows(spark, sf001)
    long = terminals.terminal_profile_history(base, 1000)
    last = long.join(long.agg(F.max("day").alias("day")), "day").select(*terminals.PROFILE_COLUMNS)
    whole = fraud.terminal_fraud_profile(spark, sf001)
    assert sorted(map(str, last.collect())) == sorted(map(str, whole.collect()))


def test_trailing_means_at_the_edges_of_windows(spark):
    at = lambda day, hour=0, micros=0: dt.datetime(2024, 3, day, hour, 0, 0, micros)
    rows = [(1, at(1, 12), 10.0), (1, at(2, 12), 30.0), (1, at(2, 12), 50.0), (1, at(2, 12, 1), 2.0), (1, at(8, 12), 7.0),
            (2, at(2, 12), 5.0), (None, at(2), 1.0), (None, at(2, 1), 3.0)]
    table = spark.createDataFrame(rows, "who long, at timestamp, paid double")
    for bucket in (86400, 3600):
        found = spending.trailing_means(table, "who", "at", "paid", days=(1, 7), bucket_seconds=bucket).collect()
        got = {(r["who"], r["paid"]): tuple(r)[3:] for r in found if r["who"]}
        assert got == {
            (1, 10.0): (0, None, 0, None),
            (1, 30.0): (1, 10.0, 1, 10.0),  # exactly one day later: the start counts
            (1, 50.0): (1, 10.0, 1, 10.0),
            (1, 2.0): (2, 40.0, 3, 30.0),
            (1, 7.0): (0, None, 4, 23.0),
            (2, 5.0): (0, None, 0, None),
        }


def test_a_busy_customer_is_spread_over_tasks(spark):
    hours = spark.range(24 * 200).selectExpr("7 as who", "timestamp_seconds(id * 3600) as at", "double(id) as paid")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = spending.trailing_means(hours, "who", "at", "paid").withColumn("task", F.spark_partition_id())
        assert found.groupBy("task").count().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _brute_force_pairs(rows, days):
    """Victims by comparing every payment with every fraud."""
    out = {}
    for customer, terminal, at, label in rows:
        if label == 0:
            hit = any(
                c == customer and t != terminal and f == 1 and at < when <= at + dt.timedelta(days=days)
                for c, t, when, f in rows
            )
            out[customer, terminal] = out.get((customer, terminal), False) or hit
    return out


@pytest.mark.parametrize("days", [1, 2, 3])
def test_exposures_equal_all_pairs(spark, days):
    # Made-up payments: few customers and terminals, times that often coincide or lie exactly the period apart.
    start = dt.datetime(2024, 3, 1)
    rows = [
        (i * 7 % 3, i * 5 % 4, start + dt.timedelta(hours=6 * (i * i * 11 % 40)), int(i % 5 == 0)) for i in range(1, 90)
    ]
    rows += [(9, 1, start, 0), (9, 1, start + dt.timedelta(hours=1), 1)]  # fraud at the same terminal
    rows += [(8, 1, start, 0), (8, 2, start, 1)]  # at the same instant
    rows += [(7, 1, start, 0), (7, 2, start + dt.timedelta(days=days), 1)]  # at the end of the period
    rows += [(6, 1, start, 0), (6, 2, start + dt.timedelta(days=days, microseconds=1), 1)]  # just after it
    tx = spark.createDataFrame(rows, "customer_id long, terminal_id long, tx_datetime timestamp, tx_fraud long")
    found = {(r["customer_id"], r["terminal_id"]): r["victim"] for r in compromise.exposures(tx, days).collect()}
    assert found == _brute_force_pairs(rows, days)
    assert [found[k, 1] for k in (9, 8, 7, 6)] == [False, False, True, False]


def test_compromise_points_of_no_rows(spark, sf001):
    assert compromise.compromise_points(fraud.base_rows(spark, sf001).limit(0)).count() == 0
