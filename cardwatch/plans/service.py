"""Jobs over the scoring service's request table and access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import requests as rq
from cardwatch.session import saved
from cardwatch.sources.tables import read_table


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.dedupe_requests(read_table(spark, base_dir, "score_requests"))


def validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.validate_requests(score_requests(spark, base_dir))


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated(spark, base_dir).select("request_id", *rq.REQUEST_FIELDS, "error")


def score_requests_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.fixed_prediction(validated(spark, base_dir)).select("request_id", "pred", "error")


def alert_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = validated(spark, base_dir).where(F.col("error").isNull())
    return rq.alert_counter(valid).select("request_id", "replica", "received_at", "alert_count")


def alert_episodes(spark: SparkSession, base_dir: str, threshold: int = 50) -> DataFrame:
    """When each replica's alert fired and was resolved, and how high its counter rose."""
    valid = validated(spark, base_dir).where(F.col("error").isNull())
    # Saved, the bodies are parsed once for all passes over the counter.
    slim = saved(valid.select("request_id", "replica", "received_at", "terminal_id"), "valid-requests")
    return rq.alert_episodes(slim, threshold)


def prediction_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.prediction_counters(rq.fixed_prediction(validated(spark, base_dir)))


def request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_log")


def request_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.request_metrics(request_log(spark, base_dir))


def request_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.latency_percentiles(request_log(spark, base_dir))


def replica_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.replica_error_rate(request_log(spark, base_dir))


# --- DuckDB statements of the same results --------------------------------

# DuckDB's JSON reader accepts NaN and Infinity, which standard JSON does not.
_VALIDATED = r"""
r AS (SELECT DISTINCT ON (request_id) request_id, received_at, replica, body FROM score_requests),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND regexp_matches(body, '\}\s*$')
                       AND NOT regexp_matches(body, '[\[:,]\s*[-+]?(NaN|Infinity)\s*[,\]\}]')
                     END, false) AS obj
  FROM r
),
t AS (
  SELECT *,
    CASE WHEN obj THEN json_type(body, '$.terminal_id') END AS k1,
    CASE WHEN obj THEN json_extract_string(body, '$.terminal_id') END AS s1,
    CASE WHEN obj THEN json_type(body, '$.hour_tx_datetime') END AS k2,
    CASE WHEN obj THEN json_extract_string(body, '$.hour_tx_datetime') END AS s2,
    CASE WHEN obj THEN json_type(body, '$.tx_amount') END AS k3,
    CASE WHEN obj THEN json_extract_string(body, '$.tx_amount') END AS s3,
    CASE WHEN obj THEN json_type(body, '$.percent_fraud_on_terminal') END AS k4,
    CASE WHEN obj THEN json_extract_string(body, '$.percent_fraud_on_terminal') END AS s4
  FROM j
),
v AS (
  SELECT *,
    CASE WHEN k1 IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s1 AS BIGINT)
         WHEN k1 = 'DOUBLE' AND CAST(s1 AS DOUBLE) = floor(CAST(s1 AS DOUBLE))
              AND abs(CAST(s1 AS DOUBLE)) < 9.3e18 THEN CAST(CAST(s1 AS DOUBLE) AS BIGINT)
         WHEN k1 = 'VARCHAR' AND regexp_full_match(s1, '-?[0-9]+') THEN TRY_CAST(s1 AS BIGINT) END AS v1,
    CASE WHEN k2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(s2 AS DOUBLE)
         WHEN k2 = 'VARCHAR' AND regexp_full_match(trim(s2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(s2) AS DOUBLE) END AS v2,
    CASE WHEN k3 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(s3 AS DOUBLE)
         WHEN k3 = 'VARCHAR' AND regexp_full_match(trim(s3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(s3) AS DOUBLE) END AS v3,
    CASE WHEN k4 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(s4 AS DOUBLE)
         WHEN k4 = 'VARCHAR' AND regexp_full_match(trim(s4), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(s4) AS DOUBLE) END AS v4
  FROM t
),
e AS (
  SELECT *,
    CASE WHEN NOT obj THEN 'invalid_json'
         WHEN k1 IS NULL OR k1 = 'NULL' THEN 'missing:terminal_id'
         WHEN v1 IS NULL THEN 'invalid:terminal_id'
         WHEN k2 IS NULL OR k2 = 'NULL' THEN 'missing:hour_tx_datetime'
         WHEN v2 IS NULL THEN 'invalid:hour_tx_datetime'
         WHEN k3 IS NULL OR k3 = 'NULL' THEN 'missing:tx_amount'
         WHEN v3 IS NULL THEN 'invalid:tx_amount'
         WHEN k4 IS NULL OR k4 = 'NULL' THEN 'missing:percent_fraud_on_terminal'
         WHEN v4 IS NULL THEN 'invalid:percent_fraud_on_terminal' END AS error
  FROM v
),
checked AS (
  SELECT request_id, received_at, replica,
         CASE WHEN error IS NULL THEN v1 END AS terminal_id,
         CASE WHEN error IS NULL THEN v2 END AS hour_tx_datetime,
         CASE WHEN error IS NULL THEN v3 END AS tx_amount,
         CASE WHEN error IS NULL THEN v4 END AS percent_fraud_on_terminal, error
  FROM e
),
scored AS (
  SELECT *, CAST(CASE WHEN error IS NULL THEN
           CASE WHEN -5 + 0.015 * tx_amount + 0.1 * percent_fraud_on_terminal + 0.01 * hour_tx_datetime > 0
                THEN 1 ELSE 0 END END AS INTEGER) AS pred
  FROM checked
)"""

VALIDATE_REQUESTS_SQL = f"""WITH {_VALIDATED}
SELECT request_id, terminal_id, hour_tx_datetime, tx_amount, percent_fraud_on_terminal, error FROM checked"""

SCORE_REQUESTS_FIXED_SQL = f"""WITH {_VALIDATED}
SELECT request_id, pred, error FROM scored"""

ALERT_COUNTER_SQL = f"""WITH {_VALIDATED},
o AS (SELECT request_id, replica, received_at, terminal_id = 13 AS is_reset,
             sum(CASE WHEN terminal_id = 13 THEN 1 ELSE 0 END) OVER (PARTITION BY replica ORDER BY received_at,
                 request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
      FROM checked WHERE error IS NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY replica, seg ORDER BY received_at, request_id) AS rn FROM o)
SELECT request_id, replica, received_at, CAST(CASE WHEN seg = 0 THEN rn ELSE rn - 1 END AS BIGINT) AS alert_count
FROM n"""

ALERT_EPISODES_SQL = f"""WITH c AS ({ALERT_COUNTER_SQL}),
g AS (SELECT *, count(*) FILTER (WHERE alert_count = 0) OVER (PARTITION BY replica ORDER BY received_at, request_id) AS seg
      FROM c),
p AS (SELECT replica, seg, max(alert_count) AS peak_count, min(received_at) FILTER (WHERE alert_count = 0) AS reset_at
      FROM g GROUP BY replica, seg)
SELECT g.replica, g.request_id AS fired_request_id, g.received_at AS fired_at, n.reset_at AS resolved_at, p.peak_count
FROM g JOIN p USING (replica, seg) LEFT JOIN p n ON n.replica = g.replica AND n.seg = g.seg + 1
WHERE g.alert_count = 51"""

PREDICTION_COUNTERS_SQL = f"""WITH {_VALIDATED},
w AS (SELECT replica, to_timestamp(floor(epoch_us(received_at) / 10000000) * 10) AS window_start, pred
      FROM scored WHERE error IS NULL)
SELECT replica, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE pred = 0) AS zero_answered
FROM w GROUP BY replica, window_start"""

REQUEST_METRICS_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, method, path, status,
       count(*) AS requests, coalesce(sum(latency_ms), 0) AS latency_sum_ms,
       [count(*) FILTER (WHERE latency_ms <= 5), count(*) FILTER (WHERE latency_ms <= 10),
        count(*) FILTER (WHERE latency_ms <= 25), count(*) FILTER (WHERE latency_ms <= 50),
        count(*) FILTER (WHERE latency_ms <= 75), count(*) FILTER (WHERE latency_ms <= 100),
        count(*) FILTER (WHERE latency_ms <= 250), count(*) FILTER (WHERE latency_ms <= 500),
        count(*) FILTER (WHERE latency_ms <= 750), count(*) FILTER (WHERE latency_ms <= 1000),
        count(*) FILTER (WHERE latency_ms <= 2500), count(*) FILTER (WHERE latency_ms <= 5000),
        count(*) FILTER (WHERE latency_ms <= 7500), count(*) FILTER (WHERE latency_ms <= 10000),
        count(latency_ms)] AS latency_buckets
FROM request_log GROUP BY 1, method, path, status"""

REPLICA_ERROR_RATE_SQL = """
SELECT replica, date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 499) + count(*) FILTER (WHERE status >= 500)) / count(*)
         AS failed_share
FROM request_log WHERE path = '/predict' GROUP BY replica, date_trunc('hour', ts)"""
