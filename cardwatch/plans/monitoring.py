"""Demand-forecast monitoring: quality per period, error analysis and drift of each batch against the baseline.

The baseline and three batches are fixed date ranges (both ends inclusive);
the first two batches share a day.  Every job reads ``demand_hourly`` with
repeated (station, day, hour) rows counted once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import drift, monitoring, runs
from cardwatch.operators.monitoring import Period
from cardwatch.operators.transactions import base_transactions
from cardwatch.schemas import DEMAND_SCHEMA
from cardwatch.session import new_work_dir
from cardwatch.sources.raw_files import read_typed_csv
from cardwatch.sources.tables import read_table

BASELINE = "baseline"
PERIODS = [
    Period(BASELINE, dt.date(2024, 3, 1), dt.date(2024, 3, 28)),
    Period("batch_1", dt.date(2024, 3, 29), dt.date(2024, 4, 30)),
    Period("batch_2", dt.date(2024, 4, 30), dt.date(2024, 5, 31)),
    Period("batch_3", dt.date(2024, 6, 1), dt.date(2024, 6, 28)),
]
BATCHES = [p.name for p in PERIODS if p.name != BASELINE]
NUMERIC = ["temp", "atemp", "hum", "windspeed", "mnth", "hr", "weekday", "cnt", "forecast_cnt"]
CATEGORICAL = ["season", "holiday", "workingday"]
TARGET, PREDICTION = "cnt", "forecast_cnt"
# The monitoring job's own drift test and threshold (its p-values never exceed 0.25).
MONITOR_THRESHOLD = 0.9


def demand_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "demand_hourly").dropDuplicates(["station_id", "dteday", "hr"])


def tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.tag_periods(demand_rows(spark, base_dir), PERIODS, "dteday")


def errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.with_error(tagged(spark, base_dir), PREDICTION, TARGET)


def counts(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    return drift.value_counts(tagged(spark, base_dir), columns, BASELINE, BATCHES)


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagged(spark, base_dir).select(
        "period", "station_id", "dteday", "hr", monitoring.hour_timestamp("dteday", "hr").alias("ts")
    )


def import_demand_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load exported CSV files of hourly demand into a typed table with the time index ``ts``, and return that table."""
    rows = read_typed_csv(spark, csv_path, DEMAND_SCHEMA)
    rows.withColumn("ts", monitoring.hour_timestamp("dteday", "hr")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def regression_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.regression_quality(errors(spark, base_dir), ["period"], TARGET)


def error_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = monitoring.with_error(demand_rows(spark, base_dir), PREDICTION, TARGET)
    return monitoring.error_over_time(rows, "dteday", TARGET, PREDICTION)


def error_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.error_histogram(errors(spark, base_dir), PERIODS, 20)


def error_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.error_normality(errors(spark, base_dir))


def error_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.error_bias(errors(spark, base_dir)).select(
        "period", "group", "n", "mean_error", "mean_temp", "mean_hum", "mean_hr", "mode_workingday"
    )


def drift_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.ks_test(counts(spark, base_dir, NUMERIC), BATCHES, NUMERIC)


def drift_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.categorical_test(counts(spark, base_dir, CATEGORICAL), BATCHES, CATEGORICAL)


def drift_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    c = counts(spark, base_dir, NUMERIC + CATEGORICAL)
    return drift.distance_drift(c, BATCHES, NUMERIC, CATEGORICAL)


def drift_anderson(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.anderson_darling(counts(spark, base_dir, NUMERIC), BATCHES, NUMERIC, threshold=MONITOR_THRESHOLD)


def dataset_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tagged(spark, base_dir)
    c = drift.value_counts(rows, NUMERIC, BASELINE, BATCHES)
    reference_rows = rows.where(F.col("period") == BASELINE).count()
    return drift.dataset_drift(c, BATCHES, NUMERIC, reference_rows)


# Column types for the custom test: the monitored numbers and the few-valued categories.
COLUMN_TYPES = {**{c: "num" for c in NUMERIC}, **{c: "cat" for c in CATEGORICAL}}
ANDERSON_CUSTOM = drift.CustomDriftTest(
    name="anderson_darling", score=drift.anderson_p_score, allowed_types=("num",), threshold=MONITOR_THRESHOLD
)


def custom_drift_test(spark: SparkSession, base_dir: str, test: drift.CustomDriftTest = ANDERSON_CUSTOM) -> DataFrame:
    """Run a caller-supplied drift test over the value counts of the columns it allows."""
    c = counts(spark, base_dir, NUMERIC + CATEGORICAL)
    return drift.run_custom_test(test, c, BATCHES, COLUMN_TYPES)


def batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: begin, end, mean error, MAE and Anderson-Darling drift share, rounded to three decimals."""
    errs = errors(spark, base_dir).where(F.col("period") != BASELINE)
    quality = errs.groupBy(F.col("period").alias("batch")).agg(
        F.avg("error").alias("me"), F.avg(F.abs(F.col("error"))).alias("mae")
    )
    ad = drift_anderson(spark, base_dir)
    share = ad.groupBy("batch").agg(F.avg(F.col("drifted").cast("double")).alias("drift_share"))
    spans = spark.createDataFrame(
        [
            (p.name, f"{p.begin.isoformat()} 00:00:00", f"{p.end.isoformat()} 23:00:00")
            for p in PERIODS
            if p.name != BASELINE
        ],
        "batch string, begin string, end string",
    )
    return spans.join(quality, "batch", "left").join(share, "batch", "left").select(
        "batch",
        "begin",
        "end",
        F.bround("me", 3).alias("me"),
        F.bround("mae", 3).alias("mae"),
        F.bround("drift_share", 3).alias("drift_share"),
    )


def log_batch_runs(report: DataFrame, history_dir: str, experiment: str = "demand-monitoring") -> None:
    """Append one tracked run per batch: parameters begin and end, metrics me, mae and drift_share."""
    run_id = F.md5(F.concat(F.lit(uuid.uuid4().hex), F.col("batch")))
    with_id = report.withColumn("run_id", run_id).withColumn("logged_at", F.current_timestamp())
    metrics = with_id.select(
        F.lit(experiment).alias("experiment"),
        "run_id",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("double").alias("value")) for k in ("me", "mae", "drift_share")])
        ).alias("kv"),
        "logged_at",
    ).select("experiment", "run_id", "kv.key", F.lit(0).alias("step"), "kv.value", "logged_at")
    params = with_id.select(
        F.lit(experiment).alias("experiment"),
        "run_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in ("begin", "end")])).alias("kv"),
    ).select("experiment", "run_id", "kv.key", "kv.value")
    runs.log_run(history_dir, metrics, params)


def monitor_demand_batches(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """Report every batch against the baseline and log each as a tracked run."""
    report = batch_report(spark, base_dir)
    history_dir = history_dir or new_work_dir(spark, "run-history")
    # The report is small (one row per batch); write it once so logging and the result agree.
    report_dir = f"{history_dir}/batch_reports/report={uuid.uuid4().hex}"
    report.write.mode("overwrite").parquet(report_dir)
    written = spark.read.parquet(report_dir)
    log_batch_runs(written, history_dir)
    return written


def transaction_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly drift of amount and hour against March by normed Wasserstein distance."""
    base = base_transactions(read_table(spark, base_dir, "card_tx"))
    rows = base.select(
        F.date_format("tx_datetime", "yyyy-MM").alias("period"), "tx_amount", F.hour("tx_datetime").alias("hour")
    )
    months = ["2024-04", "2024-05", "2024-06"]
    c = drift.value_counts(rows, ["tx_amount", "hour"], "2024-03", months)
    out = drift.wasserstein_normed(c, months, ["tx_amount", "hour"])
    return out.select(
        F.col("batch").alias("month"), "column_name", "score", F.coalesce(F.col("score") >= 0.1, F.lit(False)).alias("drifted")
    )


# --- DuckDB statements of the same results --------------------------------

_ROWS = """
rows AS (SELECT DISTINCT ON (station_id, dteday, hr) * FROM demand_hourly),
periods AS (SELECT * FROM (VALUES ('baseline', DATE '2024-03-01', DATE '2024-03-28'),
                                  ('batch_1', DATE '2024-03-29', DATE '2024-04-30'),
                                  ('batch_2', DATE '2024-04-30', DATE '2024-05-31'),
                                  ('batch_3', DATE '2024-06-01', DATE '2024-06-28')) p(period, b, e)),
tagged AS (SELECT p.period, r.* FROM rows r JOIN periods p ON r.dteday BETWEEN p.b AND p.e),
errs AS (SELECT *, CAST(forecast_cnt AS DOUBLE) - CAST(cnt AS DOUBLE) AS error FROM tagged
         WHERE forecast_cnt IS NOT NULL AND cnt IS NOT NULL)"""

ASSIGN_BATCHES_SQL = f"""WITH {_ROWS}
SELECT period, station_id, dteday, hr, CAST(dteday AS TIMESTAMP) + hr * INTERVAL 1 HOUR AS ts FROM tagged"""

REGRESSION_QUALITY_SQL = f"""WITH {_ROWS}
SELECT period, count(*) AS n, avg(error) AS me, avg(abs(error)) AS mae,
       100 * avg(CASE WHEN cnt <> 0 THEN abs(error) / abs(cnt) END) AS mape,
       stddev_samp(error) AS error_std, stddev_samp(abs(error)) AS abs_error_std, sqrt(avg(error * error)) AS rmse,
       CASE WHEN var_pop(cnt) * count(*) > 0 THEN 1 - sum(error * error) / (var_pop(cnt) * count(*)) END AS r2,
       max(abs(error)) AS max_abs_error
FROM errs GROUP BY period"""

ERROR_OVER_TIME_SQL = """WITH rows AS (SELECT DISTINCT ON (station_id, dteday, hr) * FROM demand_hourly),
e AS (SELECT *, CAST(forecast_cnt AS DOUBLE) - cnt AS error FROM rows WHERE forecast_cnt IS NOT NULL AND cnt IS NOT NULL)
SELECT dteday, count(*) AS n, avg(cnt) AS mean_cnt, avg(forecast_cnt) AS mean_forecast, avg(error) AS me,
       stddev_samp(error) AS error_std, 100 * avg(CASE WHEN cnt <> 0 THEN abs(error) / abs(cnt) END) AS mape
FROM e GROUP BY dteday"""

ERROR_DISTRIBUTION_SQL = f"""WITH {_ROWS},
b AS (SELECT min(error) AS lo, max(error) AS hi, (max(error) - min(error)) / 20.0 AS w FROM errs),
binned AS (SELECT period, CAST(CASE WHEN b.w = 0 THEN 0 ELSE least(floor((error - b.lo) / b.w), 19) END AS INTEGER)
                  AS bin FROM errs, b),
c AS (SELECT period, bin, count(*) AS n FROM binned GROUP BY period, bin),
grid AS (SELECT period, CAST(g.bin AS INTEGER) AS bin FROM periods, (SELECT unnest(range(20)) AS bin) g)
SELECT grid.period, grid.bin, b.lo + grid.bin * b.w AS bin_start, b.lo + (grid.bin + 1) * b.w AS bin_end,
       coalesce(c.n, 0) AS count
FROM grid CROSS JOIN b LEFT JOIN c ON c.period = grid.period AND c.bin = grid.bin"""

_QUANTILES = """
vc AS (SELECT period, error, count(*) AS c FROM errs GROUP BY period, error),
cum AS (SELECT *, sum(c) OVER (PARTITION BY period ORDER BY error) AS cc, sum(c) OVER (PARTITION BY period) AS n
        FROM vc),
qs AS (SELECT unnest([{qs}]) AS q),
quant AS (SELECT period, q, min(error) AS quantile FROM cum, qs WHERE cc / n >= q GROUP BY period, q)"""

ERROR_NORMALITY_SQL = f"""WITH {_ROWS}, {_QUANTILES.format(qs="0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99")},
z AS (SELECT * FROM (VALUES (0.01, -2.3263478740408408), (0.05, -1.6448536269514729),
                            (0.1, -1.2815515655446004), (0.25, -0.6744897501960817), (0.5, 0.0),
                            (0.75, 0.6744897501960817), (0.9, 1.2815515655446004),
                            (0.95, 1.6448536269514722), (0.99, 2.3263478740408408)) t(q, z)),
mom AS (SELECT period, avg(error) AS mu, stddev_samp(error) AS sd FROM errs GROUP BY period)
SELECT quant.period, CAST(quant.q AS DOUBLE) AS q, quant.quantile AS error_quantile, mu + sd * z.z AS normal_quantile
FROM quant JOIN mom USING (period) JOIN z ON abs(z.q - quant.q) < 1e-12"""

ERROR_BIAS_SQL = f"""WITH {_ROWS}, {_QUANTILES.format(qs="0.05, 0.95")},
cuts AS (SELECT period, max(quantile) FILTER (WHERE q = 0.05) AS lo, max(quantile) FILTER (WHERE q = 0.95) AS hi
         FROM quant GROUP BY period),
g AS (SELECT errs.*, CASE WHEN error <= lo THEN 'under' WHEN error >= hi THEN 'over' ELSE 'majority' END AS grp
      FROM errs JOIN cuts USING (period)),
modes AS (SELECT period, grp, arg_min(workingday, (-c, workingday)) AS mode_workingday
          FROM (SELECT period, grp, workingday, count(*) AS c FROM g GROUP BY ALL) GROUP BY period, grp)
SELECT period, grp AS "group", count(*) AS n, avg(error) AS mean_error, avg(temp) AS mean_temp, avg(hum) AS mean_hum,
       avg(hr) AS mean_hr, any_value(CAST(mode_workingday AS INTEGER)) AS mode_workingday
FROM g JOIN modes USING (period, grp) GROUP BY period, grp"""

_COUNTS = """
long AS (SELECT period, column_name, value FROM tagged
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ({cols}))),
vals AS (SELECT period, column_name, CAST(value AS DOUBLE) AS value FROM long WHERE value IS NOT NULL),
cnt AS (
  SELECT b.batch, v.column_name, v.value,
         sum(CASE WHEN v.period = 'baseline' THEN 1 ELSE 0 END) AS n_ref,
         sum(CASE WHEN v.period = b.batch THEN 1 ELSE 0 END) AS n_cur
  FROM vals v JOIN (VALUES ('batch_1'), ('batch_2'), ('batch_3')) b(batch)
    ON v.period = 'baseline' OR v.period = b.batch
  GROUP BY b.batch, v.column_name, v.value
)"""

_NUM_COLS = "temp, atemp, hum, windspeed, mnth, hr, weekday, cnt, forecast_cnt"
_CAT_COLS = "season, holiday, workingday"

_TAGGED_DOUBLES = """
tagged2 AS (SELECT period, CAST(temp AS DOUBLE) AS temp, CAST(atemp AS DOUBLE) AS atemp, CAST(hum AS DOUBLE) AS hum,
              CAST(windspeed AS DOUBLE) AS windspeed, CAST(mnth AS DOUBLE) AS mnth, CAST(hr AS DOUBLE) AS hr,
              CAST(weekday AS DOUBLE) AS weekday, CAST(cnt AS DOUBLE) AS cnt,
              CAST(forecast_cnt AS DOUBLE) AS forecast_cnt, CAST(season AS DOUBLE) AS season,
              CAST(holiday AS DOUBLE) AS holiday, CAST(workingday AS DOUBLE) AS workingday FROM tagged)"""

# The Kolmogorov tail needs a series DuckDB cannot state simply; statistics are compared.
DRIFT_KS_SQL = f"""WITH {_ROWS}, {_TAGGED_DOUBLES}, {_COUNTS.format(cols=_NUM_COLS).replace('FROM tagged', 'FROM tagged2')},
c AS (SELECT *, sum(n_ref) OVER w AS cr, sum(n_cur) OVER w AS cc,
             sum(n_ref) OVER (PARTITION BY batch, column_name) AS m, sum(n_cur) OVER (PARTITION BY batch, column_name) AS n
      FROM cnt WINDOW w AS (PARTITION BY batch, column_name ORDER BY value))
SELECT batch, column_name, CASE WHEN max(n) > 0 AND max(m) > 0 THEN max(abs(cc / n - cr / m)) END AS statistic
FROM c GROUP BY batch, column_name"""

DRIFT_CATEGORICAL_SQL = f"""WITH {_ROWS}, {_TAGGED_DOUBLES}, {_COUNTS.format(cols=_CAT_COLS).replace('FROM tagged', 'FROM tagged2')},
per AS (SELECT batch, column_name, count(*) AS k, sum(n_ref) AS m, sum(n_cur) AS n, max(value) AS high
        FROM cnt GROUP BY batch, column_name),
j AS (SELECT cnt.*, k, m, n, high, n_ref * 1.0 / m * n AS e FROM cnt JOIN per USING (batch, column_name)),
t AS (SELECT batch, column_name, any_value(k) AS k, any_value(m) AS m, any_value(n) AS n,
             sum(CASE WHEN e > 0 THEN (n_cur - e) * (n_cur - e) / e END) AS chi2,
             sum(CASE WHEN value = high THEN n_cur ELSE 0 END) AS ch, sum(CASE WHEN value = high THEN n_ref ELSE 0 END) AS rh
      FROM j GROUP BY batch, column_name)
SELECT batch, column_name, CASE WHEN k = 2 THEN 'z_test' ELSE 'chi_square' END AS test,
  CASE WHEN k = 1 THEN 0.0
       WHEN k = 2 THEN (ch * 1.0 / n - rh * 1.0 / m)
            / sqrt(((ch + rh) * 1.0 / (n + m)) * (1 - (ch + rh) * 1.0 / (n + m)) * (1.0 / n + 1.0 / m))
       ELSE chi2 END AS statistic
FROM t"""

DRIFT_DISTANCE_SQL = f"""WITH {_ROWS}, {_TAGGED_DOUBLES},
{_COUNTS.format(cols=_NUM_COLS + ', ' + _CAT_COLS).replace('FROM tagged', 'FROM tagged2')},
c AS (SELECT *, sum(n_ref) OVER w AS cr, sum(n_cur) OVER w AS cc, lead(value) OVER w AS nv,
             sum(n_ref) OVER (PARTITION BY batch, column_name) AS m, sum(n_cur) OVER (PARTITION BY batch, column_name) AS n
      FROM cnt WINDOW w AS (PARTITION BY batch, column_name ORDER BY value)),
ws AS (SELECT batch, column_name, coalesce(sum(abs(cc / n - cr / m) * (nv - value)), 0) AS w,
              sqrt(greatest(sum(n_ref * value * value) / max(m) - pow(sum(n_ref * value) / max(m), 2), 0)) AS sd,
              abs(sum(n_ref * value) / max(m)) AS mu
       FROM c WHERE column_name IN ('temp', 'atemp', 'hum', 'windspeed', 'mnth', 'hr', 'weekday', 'cnt', 'forecast_cnt')
       GROUP BY batch, column_name),
js AS (SELECT batch, column_name,
              sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END) / 2
                 + sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2, 0)) AS d
       FROM (SELECT *, n_cur * 1.0 / n AS p, n_ref * 1.0 / m AS q FROM c)
       WHERE column_name IN ('season', 'holiday', 'workingday') GROUP BY batch, column_name)
SELECT batch, column_name, 'wasserstein' AS method,
       CASE WHEN sd > greatest(mu, 1.0) * 1e-12 THEN w / sd END AS score,
       coalesce(CASE WHEN sd > greatest(mu, 1.0) * 1e-12 THEN w / sd END >= 0.1, false) AS drifted FROM ws
UNION ALL
SELECT batch, column_name, 'jensenshannon', d, coalesce(d >= 0.1, false) FROM js"""

TRANSACTION_DRIFT_SQL = """WITH
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tx_datetime, customer_id, terminal_id,
           tx_amount, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario) AS rn
    FROM card_tx
    WHERE transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
      AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
      AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
      AND NOT isnan(tx_amount)
  ) WHERE rn = 1 AND tx_amount > 0 AND customer_id > 0
),
rows AS (SELECT strftime(tx_datetime AT TIME ZONE 'UTC', '%Y-%m') AS period, tx_amount,
                CAST(hour(tx_datetime AT TIME ZONE 'UTC') AS DOUBLE) AS hour FROM base),
long AS (SELECT period, column_name, value FROM rows UNPIVOT (value FOR column_name IN (tx_amount, hour))),
cnt AS (
  SELECT b.batch, v.column_name, v.value,
         sum(CASE WHEN v.period = '2024-03' THEN 1 ELSE 0 END) AS n_ref,
         sum(CASE WHEN v.period = b.batch THEN 1 ELSE 0 END) AS n_cur
  FROM long v JOIN (VALUES ('2024-04'), ('2024-05'), ('2024-06')) b(batch) ON v.period = '2024-03' OR v.period = b.batch
  GROUP BY b.batch, v.column_name, v.value),
c AS (SELECT *, sum(n_ref) OVER w AS cr, sum(n_cur) OVER w AS cc, lead(value) OVER w AS nv,
             sum(n_ref) OVER (PARTITION BY batch, column_name) AS m, sum(n_cur) OVER (PARTITION BY batch, column_name) AS n
      FROM cnt WINDOW w AS (PARTITION BY batch, column_name ORDER BY value)),
ws AS (SELECT batch, column_name, coalesce(sum(abs(cc / n - cr / m) * (nv - value)), 0) AS w,
              sqrt(greatest(sum(n_ref * value * value) / max(m) - pow(sum(n_ref * value) / max(m), 2), 0)) AS sd,
              abs(sum(n_ref * value) / max(m)) AS mu
       FROM c GROUP BY batch, column_name)
SELECT batch AS month, column_name, CASE WHEN sd > greatest(mu, 1.0) * 1e-12 THEN w / sd END AS score,
       coalesce(CASE WHEN sd > greatest(mu, 1.0) * 1e-12 THEN w / sd END >= 0.1, false) AS drifted
FROM ws"""
