"""Request validation, scoring, counters and access-log metrics."""

import math

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import requests as rq
from cardwatch.plans import service
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (service.validate_requests, service.VALIDATE_REQUESTS_SQL),
    (service.score_requests_fixed, service.SCORE_REQUESTS_FIXED_SQL),
    (service.alert_counter, service.ALERT_COUNTER_SQL),
    (service.alert_episodes, service.ALERT_EPISODES_SQL),
    (service.prediction_counters, service.PREDICTION_COUNTERS_SQL),
    (service.request_metrics, service.REQUEST_METRICS_SQL),
    (service.replica_error_rate, service.REPLICA_ERROR_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches(job(spark, folder), sql, folder)


def test_validation_edge_cases(spark):
    # Request bodies made up for the test.
    bodies = [
        ('{"terminal_id": 1, "hour_tx_datetime": 2.0, "tx_amount": 3.0, "percent_fraud_on_terminal": 0.3}', None),
        ('{"terminal_id": "ssssss", "hour_tx_datetime": 2.0, "tx_amount": 3.0, "percent_fraud_on_terminal": 0.3}',
         "invalid:terminal_id"),
        ('{"terminal_id": 12.0, "hour_tx_datetime": 2, "tx_amount": " 3.5 ", "percent_fraud_on_terminal": "1"}', None),
        ('{"terminal_id": 12.5, "hour_tx_datetime": 2, "tx_amount": 3, "percent_fraud_on_terminal": 1}',
         "invalid:terminal_id"),
        ('{"terminal_id": "１２", "hour_tx_datetime": 2, "tx_amount": 3, "percent_fraud_on_terminal": 1}',
         "invalid:terminal_id"),
        ('{"terminal_id": 99999999999999999999, "hour_tx_datetime": 2, "tx_amount": 3, '
         '"percent_fraud_on_terminal": 1}', "invalid:terminal_id"),
        ('{"terminal_id": 5, "hour_tx_datetime": null, "tx_amount": 3, "percent_fraud_on_terminal": 1}',
         "missing:hour_tx_datetime"),
        ('{"terminal_id": 5, "hour_tx_datetime": 1, "tx_amount": NaN, "percent_fraud_on_terminal": 1}',
         "invalid_json"),
        ('{"terminal_id": 5, "hour_tx_datetime": 1, "tx_amount": 2', "invalid_json"),
        ('[1, 2]', "invalid_json"),
        ('{"terminal_id": 5, "hour_tx_datetime": 1, "tx_amount": 2, "percent_fraud_on_terminal": 1} x', "invalid_json"),
        ('{"Terminal_id": 5, "hour_tx_datetime": 1, "tx_amount": 2, "percent_fraud_on_terminal": 1}',
         "missing:terminal_id"),
        ('{"terminal_id": 5, "hour_tx_datetime": true, "tx_amount": 2, "percent_fraud_on_terminal": 1}',
         "invalid:hour_tx_datetime"),
        ('{"terminal_id": 5, "hour_tx_datetime": 1, "tx_amount": "NaN", "percent_fraud_on_terminal": 1}',
         "invalid:tx_amount"),
        ('{"percent_fraud_on_terminal": 1, "tx_amount": 2, "hour_tx_datetime": 1, "terminal_id": "-7", "x": [1]}',
         None),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(bodies)], "request_id long, body string")
    out = {r["request_id"]: r for r in rq.validate_requests(df).collect()}
    for i, (_, expected) in enumerate(bodies):
        assert out[i]["error"] == expected, (bodies[i][0], out[i]["error"])
        if expected is not None:
            assert out[i]["terminal_id"] is None
    assert out[2]["terminal_id"] == 12 and out[2]["tx_amount"] == 3.5
    assert out[14]["terminal_id"] == -7
    scored = {r["request_id"]: r["pred"] for r in rq.fixed_prediction(rq.validate_requests(df)).collect()}
    assert isinstance(scored[0], int) and scored[1] is None


def test_alert_counter_across_buckets(spark):
    # Requests over three days on two replicas, made up for the test.
    rows = []
    terms = [1, 2, 13, 4, 5, 13, 13, 8, 9, 10, 11, 13, 1]
    for i, t in enumerate(terms):
        rows.append((i, "a", f"2024-03-0{1 + i // 5} 0{i % 5}:00:00", t))
        rows.append((100 + i, "b", f"2024-03-0{1 + i // 5} 0{i % 5}:00:00", 2))
    df = spark.createDataFrame(rows, "request_id long, replica string, ts string, terminal_id long").withColumn(
        "received_at", F.to_timestamp("ts")
    )
    out = {r["request_id"]: r["alert_count"] for r in rq.alert_counter(df).collect()}
    expected, count = [], 0
    for t in terms:
        count = 0 if t == 13 else count + 1
        expected.append(count)
    assert [out[i] for i in range(len(terms))] == expected
    assert [out[100 + i] for i in range(len(terms))] == list(range(1, len(terms) + 1))


def test_alert_episodes_across_hours(spark):
    # Terminals of made-up requests, one every 25 minutes on each replica.
    calls = {"a": [1, 1, 1, 1, 13, 1, 1, 13, 1, 1, 1], "b": [13, 1, 1], "c": [2, 2, 2, 13]}
    rows = [(i + 100 * ord(r), r, 1709300000 + 1500 * i, t) for r, own in calls.items() for i, t in enumerate(own)]
    table = spark.createDataFrame(rows, "request_id long, replica string, at long, terminal_id long")
    valid = table.withColumn("received_at", F.timestamp_seconds("at"))
    found = rq.alert_episodes(valid, threshold=2).collect()
    lasted = lambda r: r["resolved_at"] and (r["resolved_at"] - r["fired_at"]).total_seconds() / 1500
    got = sorted((r["replica"], r["fired_request_id"] % 100, lasted(r), r["peak_count"]) for r in found)
    assert got == [("a", 2, 2, 4), ("a", 10, None, 3), ("c", 2, 1, 3)]


def test_latency_percentiles_within_rank_error(spark, sf001):
    log = service.request_log(spark, sf001).where(F.col("latency_ms").isNotNull())
    approx = {(r["replica"], r["path"]): r for r in service.request_latency_percentiles(spark, sf001).collect()}
    groups = log.groupBy("replica", "path").agg(F.sort_array(F.collect_list("latency_ms")).alias("v")).collect()
    for g in groups:
        values = g["v"]
        n = len(values)
        r = approx[(g["replica"], g["path"])]
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_body_must_be_one_object(spark):
    rest = '"hour_tx_datetime": 1, "tx_amount": 2.5, "percent_fraud_on_terminal": 0.1'
    bodies = {
        f'{{"terminal_id": 5, {rest}}} {{"a": 1}}': "invalid_json",
        f'{{"terminal_id": 5, {rest}}} x}}': "invalid_json",
        f'{{"terminal_id": 5, {rest}}}, {{"a": 1}}': "invalid_json",
        f'{{"terminal_id": 5, {rest}}}]': "invalid_json",
        f'{{"terminal_id": 5, {rest}}}] x': "invalid_json",
        f'{{"terminal_id": 5, {rest}}}'.replace('"', "'"): "invalid_json",
        f'{{"terminal_id": 5.00000000001, {rest}}}': "invalid:terminal_id",
        f'{{"terminal_id": 5, "x": 1, "x": 2, {rest}}}': None,
        f'  {{"terminal_id": 5.0, {rest}}} ': None,
    }
    checked = rq.validate_requests(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r["body"]: r["error"] for r in checked.collect()} == bodies
