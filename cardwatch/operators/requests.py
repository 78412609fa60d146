"""Scoring requests and the service access log, as tables.

The HTTP service validates one JSON body at a time and keeps two in-process
counters.  Here the same rules run over whole request tables: validation with
the variant type, scoring, the zero-prediction counter per 10-second window,
the alert counter per replica, and request metrics from the access log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import fixed_margin
from cardwatch.functions.parsing import json_object
from cardwatch.functions.rows import evaluate_once

REQUEST_FIELDS = ["terminal_id", "hour_tx_datetime", "tx_amount", "percent_fraud_on_terminal"]
FLOAT_FIELDS = REQUEST_FIELDS[1:]
RESET_TERMINAL = 13
# Upper bounds (ms) of the latency histogram buckets; the last bucket is unbounded.
LATENCY_BUCKETS_MS = [5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000]

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)\z"


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated log rows are exact copies."""
    return requests.dropDuplicates(["request_id"])


def _terminal_value(sub: Column) -> Column:
    """A JSON integer, a number with zero fraction, or a string of ASCII digits, in 64-bit range."""
    kind = F.schema_of_variant(sub)
    as_text = F.try_variant_get(sub, "$", "string")
    as_dec = F.try_variant_get(sub, "$", "decimal(38,10)")
    as_double = F.try_variant_get(sub, "$", "double")
    numeric = kind.rlike(_NUMBER_TYPES)
    # A decimal is cut to ten places, so the double has to be whole as well.
    whole_decimal = as_dec.isNotNull() & (as_dec == F.floor(as_dec)) & (as_double == F.floor(as_double))
    whole_double = as_double.isNotNull() & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.3e18))
    from_number = F.when(
        numeric & (whole_decimal | (as_dec.isNull() & whole_double)), F.try_variant_get(sub, "$", "bigint")
    )
    from_text = F.when((kind == "STRING") & as_text.rlike(_INTEGER_TEXT), as_text.try_cast("bigint"))
    return F.coalesce(from_number, from_text)


def _float_value(sub: Column) -> Column:
    """A JSON number, or a string holding a decimal number with blanks around it allowed."""
    kind = F.schema_of_variant(sub)
    as_text = F.regexp_replace(F.try_variant_get(sub, "$", "string"), r"^\s+|\s+\z", "")
    from_number = F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(sub, "$", "double"))
    from_text = F.when((kind == "STRING") & as_text.rlike(_DECIMAL_TEXT), as_text.try_cast("double"))
    return F.coalesce(from_number, from_text)


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Typed features and an error code per request.

    The body must be one standard JSON object: single quotes, ``NaN``,
    truncated text and text after the object are ``invalid_json``, while
    other keys may be there and repeat.  Fields are
    checked in order; the first absent or null one gives ``missing:FIELD``,
    the first of the wrong type ``invalid:FIELD``.  Invalid requests carry
    NULL features.
    """
    fields = ", ".join(f"{name}: variant" for name in REQUEST_FIELDS)
    parsed = evaluate_once(requests.withColumn("__v", json_object(F.col(body), fields)))
    subs = {name: F.col("__v")[name] for name in REQUEST_FIELDS}
    values = {"terminal_id": _terminal_value(subs["terminal_id"])}
    values.update({name: _float_value(subs[name]) for name in FLOAT_FIELDS})
    error = F.when(F.col("__v").isNull(), F.lit("invalid_json"))
    for name in REQUEST_FIELDS:
        sub = subs[name]
        missing = sub.isNull() | F.coalesce(F.is_variant_null(sub), F.lit(False))
        error = error.when(missing, F.lit(f"missing:{name}")).when(values[name].isNull(), F.lit(f"invalid:{name}"))
    checked = evaluate_once(
        parsed.select(
            *requests.columns, *[values[name].alias(f"__{name}") for name in REQUEST_FIELDS], error.alias("error")
        )
    )
    ok = F.col("error").isNull()
    return checked.select(
        *requests.columns,
        *[F.when(ok, F.col(f"__{name}")).alias(name) for name in REQUEST_FIELDS],
        "error",
    )


def fixed_prediction(df: DataFrame) -> DataFrame:
    """The fixed formula's 0/1 answer on the request's own features (NULL for invalid requests)."""
    margin = fixed_margin(F.col("tx_amount"), F.col("percent_fraud_on_terminal"), F.col("hour_tx_datetime"))
    return df.withColumn("pred", F.when(F.col("error").isNull(), F.when(margin > 0, 1).otherwise(0)).cast("int"))


def alert_counter(
    valid: DataFrame,
    partition_cols: Sequence[str] = ("replica",),
    time_col: str = "received_at",
    tie_col: str = "request_id",
    reset: Column | None = None,
    bucket: str = "hour",
    with_previous: bool = False,
) -> DataFrame:
    """Running count of requests since the last reset request, per replica.

    0 after a reset request (terminal 13 by default), otherwise one more than
    after the previous request.  Requests are cut into time buckets so a busy
    replica is spread over many tasks: counts run inside each bucket, and the
    count carried into a bucket comes from a small per-bucket summary.  With
    ``with_previous``, ``previous_count`` is the count before the request.
    """
    keys = list(partition_cols)
    reset = reset if reset is not None else (F.col("terminal_id") == RESET_TERMINAL)
    rows = valid.withColumn("__reset", reset.cast("int")).withColumn("__b", F.date_trunc(bucket, F.col(time_col)))
    inner = Window.partitionBy(*keys, "__b").orderBy(time_col, tie_col)
    local = rows.withColumn("__seg", F.sum("__reset").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    local = local.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(*keys, "__b", "__seg").orderBy(time_col, tie_col))
    )
    # Per bucket: rows, whether it resets, and the count after its last row when it does.
    summary = local.groupBy(*keys, "__b").agg(
        F.count("*").alias("__n"),
        F.max("__seg").alias("__resets"),
        F.max_by(F.col("__rn") - 1, F.struct("__seg", "__rn")).alias("__tail"),
    )
    ordered = Window.partitionBy(*keys).orderBy("__b")
    summary = summary.withColumn(
        "__g", F.sum(F.when(F.col("__resets") > 0, 1).otherwise(0)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    group_w = Window.partitionBy(*keys, "__g").orderBy("__b")
    first_tail = F.first(F.when(F.col("__resets") > 0, F.col("__tail")), ignorenulls=True).over(
        group_w.rowsBetween(Window.unboundedPreceding, 0)
    )
    later_rows = F.sum(F.when(F.col("__resets") > 0, 0).otherwise(F.col("__n"))).over(
        group_w.rowsBetween(Window.unboundedPreceding, 0)
    )
    summary = summary.withColumn("__end", F.coalesce(first_tail, F.lit(0)) + later_rows)
    summary = summary.withColumn("__carry", F.coalesce(F.lag("__end").over(ordered), F.lit(0)))
    joined = local.join(summary.select(*keys, "__b", "__carry"), keys + ["__b"])
    count = F.when(F.col("__seg") == 0, F.col("__carry") + F.col("__rn")).otherwise(F.col("__rn") - 1)
    counted = joined.withColumn("alert_count", count.cast("bigint"))
    if with_previous:
        previous = F.coalesce(F.lag("alert_count").over(inner), F.col("__carry")).cast("bigint")
        counted = counted.withColumn("previous_count", previous)
    return counted.drop("__reset", "__b", "__seg", "__rn", "__carry")


def alert_episodes(valid: DataFrame, threshold: int = 50) -> DataFrame:
    """When each replica's alert fired and was resolved.

    An alert fires at the request that takes the replica's count from
    ``threshold`` to one more; the next request for the reset terminal
    resolves it.  ``peak_count`` is the highest count in between;
    ``resolved_at`` is NULL while the alert still fires.  Both ends of an alert
    are told from one row each, so only two rows per alert are brought into
    order per replica.
    """
    counted = alert_counter(valid, with_previous=True)
    fired = F.col("alert_count") == threshold + 1
    resolved = (F.col("alert_count") == 0) & (F.col("previous_count") > threshold)
    ends = counted.where(fired | resolved).select(
        "replica", "request_id", "received_at", fired.alias("fired"), F.col("previous_count").alias("peak")
    )
    now = counted.groupBy("replica").agg(F.max_by("alert_count", F.struct("received_at", "request_id")).alias("now"))
    order = Window.partitionBy("replica").orderBy("received_at", "request_id")
    after = F.lead(F.struct("received_at", "peak")).over(order)
    return ends.withColumn("end", after).where("fired").join(now, "replica").select(
        "replica",
        F.col("request_id").alias("fired_request_id"),
        F.col("received_at").alias("fired_at"),
        F.col("end.received_at").alias("resolved_at"),
        F.coalesce("end.peak", "now").alias("peak_count"),
    )


def prediction_counters(scored: DataFrame, time_col: str = "received_at", every: str = "10 seconds") -> DataFrame:
    """Per replica and time window: valid requests and those answered with 0."""
    valid = scored.where(F.col("error").isNull())
    return valid.groupBy("replica", F.window(time_col, every).alias("w")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("pred") == 0).alias("zero_answered")
    ).select(
        "replica",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "zero_answered",
    )


def request_metrics(log: DataFrame, every: str = "10 seconds") -> DataFrame:
    """Request counts, latency sum and a cumulative latency histogram per window, method, path and status."""
    latency = F.col("latency_ms")
    buckets = [F.count_if(latency <= F.lit(float(b))) for b in LATENCY_BUCKETS_MS] + [F.count(latency)]
    return log.groupBy(F.window("ts", every).alias("w"), "method", "path", "status").agg(
        F.count("*").alias("requests"),
        F.coalesce(F.sum(latency), F.lit(0.0)).alias("latency_sum_ms"),
        F.array(*buckets).alias("latency_buckets"),
    ).select(F.col("w.start").alias("window_start"), "method", "path", "status", "requests", "latency_sum_ms",
             "latency_buckets")


def latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 of latency per replica and path (mergeable sketches, no sort of the whole group)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        log.where(F.col("latency_ms").isNotNull())
        .groupBy("replica", "path")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("replica", "path", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"))
    )


def replica_error_rate(log: DataFrame, path: str = "/predict") -> DataFrame:
    """Hourly client and server error counts and the failed share per replica, for one path."""
    status = F.col("status")
    return (
        log.where(F.col("path") == path)
        .groupBy("replica", F.date_trunc("hour", "ts").alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if((status >= 400) & (status <= 499)).alias("client_errors"),
            F.count_if(status >= 500).alias("server_errors"),
        )
        .withColumn("failed_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))
    )
