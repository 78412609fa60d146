"""Cleaning, repair and typing of transaction tables.

The cleaners are separate steps so batch cleaning (drop incomplete rows,
de-duplicate), training (keep positive amounts and customers) and the stream
(repair rather than drop) compose them differently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import SECONDS_PER_DAY, TX_COLUMNS

# Survivor order of the de-duplication used by the batch job: earliest time,
# then the remaining columns in schema order.
SCHEMA_ORDER = TX_COLUMNS[1:]
# Survivor order that prefers the earlier second count before the other fields.
TIME_FIRST_ORDER = [
    "tx_datetime",
    "tx_time_seconds",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]


def is_complete(columns: Sequence[str] = TX_COLUMNS, amount: str = "tx_amount") -> Column:
    """True when no column is NULL and the amount is not NaN."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return present & ~F.isnan(F.col(amount))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = TX_COLUMNS, amount: str = "tx_amount") -> DataFrame:
    """Rows with every field present; a bag operation, so repeats stay."""
    return df.where(is_complete(columns, amount))


def dedupe_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (one or more columns): the row that is smallest by ``order`` (then any other columns).

    Written as a grouped ``min`` over a struct, so each task combines its
    copies before the shuffle and a key that holds a large share of the rows
    is reduced map-side instead of landing in one task.  Inputs must not be
    NULL in the ``order`` columns (drop incomplete rows first).
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = list(order) + rest
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in fields]).select(
        *df.columns
    )


def dedupe_transactions(df: DataFrame, order: Sequence[str] = TIME_FIRST_ORDER) -> DataFrame:
    """Complete rows only, then one row per ``transaction_id`` with a deterministic survivor."""
    return dedupe_by_key(drop_incomplete(df), "transaction_id", order)


def filter_valid(df: DataFrame) -> DataFrame:
    """Rows usable for training: positive amount (not NaN) and positive customer."""
    amount = F.col("tx_amount")
    return df.where((amount > 0) & ~F.isnan(amount) & (F.col("customer_id") > 0))


def base_transactions(card_tx: DataFrame) -> DataFrame:
    """Complete, de-duplicated, valid transactions: the input of every fraud job."""
    return filter_valid(dedupe_by_key(drop_incomplete(card_tx), "transaction_id", SCHEMA_ORDER))


def repair_customer_id(customer: Column) -> Column:
    """A negative customer id becomes positive; the smallest long, which has no positive, becomes NULL."""
    min_long = -(2**63)
    return F.when(customer == F.lit(min_long), F.lit(None).cast("bigint")).when(customer < 0, -customer).otherwise(
        customer
    )


def repair_day_index(seconds: Column, days: Column) -> Column:
    """The day index recomputed from the seconds where both are present and disagree."""
    derived = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")
    return F.when(seconds.isNotNull() & days.isNotNull() & (days != derived), derived).otherwise(days)


def repair_transactions(df: DataFrame) -> DataFrame:
    """Repair in place instead of dropping: flip negative customers, recompute wrong day indexes."""
    return df.withColumns(
        {
            "customer_id": repair_customer_id(F.col("customer_id")),
            "tx_time_days": repair_day_index(F.col("tx_time_seconds"), F.col("tx_time_days")),
        }
    )


def filter_by_label(df: DataFrame, value: int, label: str = "tx_fraud") -> DataFrame:
    """The rows of one class: fraud (1) or legitimate (0)."""
    return df.where(F.col(label) == value)


def limit_rows(df: DataFrame, n: int | None, key: str = "transaction_id") -> DataFrame:
    """An optional, repeatable cap on input rows: the ``n`` smallest keys (a per-task top-k); no cap when ``n`` is None."""
    return df if n is None else df.orderBy(key).limit(n)


def with_hour(df: DataFrame, ts: str = "tx_datetime", name: str = "hour_tx_datetime") -> DataFrame:
    """The hour of day (session time zone, UTC in these jobs) as a feature."""
    return df.withColumn(name, F.hour(F.col(ts)))


def training_view(base: DataFrame) -> DataFrame:
    """Training types: formatted time text, hour feature, float amount, int terminal and label."""
    return base.select(
        "transaction_id",
        F.date_format("tx_datetime", "yyyy-MM-dd HH:mm:ss").alias("tx_datetime_text"),
        F.hour("tx_datetime").alias("hour_tx_datetime"),
        "customer_id",
        F.col("terminal_id").try_cast("int").alias("terminal_id"),
        F.col("tx_amount").cast("float").alias("tx_amount"),
        F.col("tx_fraud").try_cast("int").alias("tx_fraud"),
    )


def daily_fraud_rate(base: DataFrame) -> DataFrame:
    """Per day: transactions, frauds, fraud share and counts per fraud scenario."""
    scenario = F.col("tx_fraud_scenario")
    return (
        base.groupBy(F.to_date("tx_datetime").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
            F.count_if(scenario == 1).alias("scenario_1"),
            F.count_if(scenario == 2).alias("scenario_2"),
            F.count_if(scenario == 3).alias("scenario_3"),
        )
        .select(
            "day",
            "n",
            "n_fraud",
            (F.col("n_fraud") / F.col("n")).alias("fraud_share"),
            "scenario_1",
            "scenario_2",
            "scenario_3",
        )
    )
