"""Terminal risk profile: counts, fraud counts and fraud percentage per terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import half_up_percent

PROFILE_COLUMNS = [
    "terminal_id",
    "cnt_transactions_on_terminal_id",
    "cnt_fraud_transactions_on_terminal_id",
    "percent_fraud_on_terminal",
]


def terminal_fraud_profile(tx: DataFrame, terminal: str = "terminal_id", label: str = "tx_fraud") -> DataFrame:
    """One aggregate per terminal (partial aggregation absorbs busy terminals).

    The fraud count is NULL when a terminal has no fraud, and so is the
    percentage: a caller picks the fill value (training and scoring use 0).
    """
    counts = tx.groupBy(terminal).agg(
        F.count("*").alias("cnt_transactions_on_terminal_id"),
        F.nullif(F.count_if(F.col(label) == 1), F.lit(0)).alias("cnt_fraud_transactions_on_terminal_id"),
    )
    return _with_percent(counts)


def _with_percent(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "percent_fraud_on_terminal",
        half_up_percent(F.col("cnt_fraud_transactions_on_terminal_id"), F.col("cnt_transactions_on_terminal_id")).cast(
            "float"
        ),
    )


def terminal_profile_history(tx: DataFrame, days: int = 30) -> DataFrame:
    """The fraud profile of every terminal as known when each UTC day begins, over the ``days`` days before it.

    Scoring with the row of its own day never uses a transaction's own or a
    later label.  Counts are aggregated by day first, so only one row per
    terminal and day is copied to the days whose window it lies in.  The last
    day is the one after the latest transaction.
    """
    daily = tx.groupBy("terminal_id", F.to_date("tx_datetime").alias("seen")).agg(
        F.count("*").alias("n"), F.count_if(F.col("tx_fraud") == 1).alias("frauds")
    )
    last = tx.select(F.date_add(F.to_date(F.max("tx_datetime")), 1)).scalar()
    windows = F.explode(F.sequence(F.date_add("seen", 1), F.least(F.date_add("seen", days), F.col("last"))))
    reached = daily.withColumn("last", last).select("terminal_id", windows.alias("day"), "n", "frauds")
    return _with_percent(
        reached.groupBy("terminal_id", "day").agg(
            F.sum("n").alias("cnt_transactions_on_terminal_id"),
            F.nullif(F.sum("frauds"), F.lit(0)).alias("cnt_fraud_transactions_on_terminal_id"),
        )
    )


def enrich_terminal_risk(
    tx: DataFrame, profile: DataFrame, fill_percent: float | None = None, terminal: str = "terminal_id"
) -> DataFrame:
    """Attach the profile columns of each row's terminal (left join; a NULL terminal never matches).

    The join is planned by Spark: adaptive execution broadcasts the profile
    when its measured size is under the broadcast threshold and otherwise
    shuffles, splitting a skewed terminal's partition.
    """
    joined = tx.join(profile, terminal, "left")
    if fill_percent is not None:
        joined = joined.withColumn(
            "percent_fraud_on_terminal",
            F.coalesce(F.col("percent_fraud_on_terminal"), F.lit(fill_percent).cast("float")),
        )
    return joined


def top_risky_terminals(profile: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terminals with the highest fraud percentage, ranked.

    Ties go to more frauds, then the lower terminal id; terminals without
    fraud come last.  ``orderBy().limit()`` plans as a per-task top-k, so only
    ``k`` rows per task are ever shuffled.
    """
    order = [
        F.col("percent_fraud_on_terminal").desc_nulls_last(),
        F.col("cnt_fraud_transactions_on_terminal_id").desc_nulls_last(),
        F.col("terminal_id").asc(),
    ]
    top = profile.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), *PROFILE_COLUMNS)
