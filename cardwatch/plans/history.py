"""One transaction history by event day, kept up to date by merging the daily files of all feeds.

The history is a folder of three tables:

- ``rows``: transactions below ``version=V/tx_date=D``; a merge writes the
  event days it changes as a new version and leaves older versions alone;
- ``changes``: which version holds a day since which merge.  One small file is
  appended per merge, after its rows, so readers see all of a merge or none;
- ``files``: the input files merged so far.

A merge that stops before its last step is simply done again: merging a file
twice changes nothing.  Versions that no longer hold any day can be deleted by
whoever owns the folder.  One merge runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.transactions import SCHEMA_ORDER, dedupe_by_key, drop_incomplete
from cardwatch.plans.cleaning import PARSED_LINES_SQL, tx_files
from cardwatch.schemas import TX_COLUMNS, TX_SCHEMA
from cardwatch.session import new_work_dir, path_exists, saved
from cardwatch.sources import raw_files

ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TX_SCHEMA) + ", version string, tx_date date"
CHANGES = "merge bigint, tx_date date, version string"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The history after the last complete merge; a filter on ``tx_date`` reads only those days."""
    changes = _table(spark, f"{history_dir}/changes", CHANGES)
    days = changes.groupBy("tx_date").agg(F.max_by("version", "merge").alias("version"))
    # One row per calendar day, so it is small on any history; the join prunes the folders of other versions.
    stored = _table(spark, f"{history_dir}/rows", ROWS).join(F.broadcast(days), ["tx_date", "version"])
    return stored.select("tx_date", *TX_COLUMNS)


def _distinct_days(rows: DataFrame, *columns: str) -> list[str]:
    """The calendar days in some columns, as text: a year that Python has no date for is still a day."""
    days = rows.select(F.explode(F.array(*[F.col(c).cast("string") for c in columns])).alias("day")).where("day IS NOT NULL")
    return sorted(row["day"] for row in days.distinct().collect())


def _on(days: list[str]) -> Column:
    return F.col("tx_date").isin([F.lit(day).cast("date") for day in days])


def merge_rows(spark: SparkSession, rows: DataFrame, history_dir: str) -> list[str]:
    """Merge complete transactions into the history and return the event days that changed.

    Of all copies of a transaction the earliest stays, ties by the lower
    remaining columns, whichever arrived first.  The days that hold copies are
    found from the stored ids alone; only these days are compared, and only
    days with a new or replaced row are written.
    """
    new = saved(dedupe_by_key(rows.select(*TX_COLUMNS), "transaction_id", SCHEMA_ORDER), "arrived-rows")
    history = read_history(spark, history_dir)
    known = history.select("transaction_id", "tx_date").join(new, "transaction_id", "left_semi")
    copies = history.where(_on(_distinct_days(known, "tx_date"))).select(
        "transaction_id", F.col("tx_date").alias("old_date"), F.struct(*SCHEMA_ORDER).alias("old")
    )
    better = F.col("old").isNull() | (F.struct(*SCHEMA_ORDER) < F.col("old"))
    winners = saved(
        new.join(copies, "transaction_id", "left")
        .where(better)
        .select(F.to_date("tx_datetime").alias("tx_date"), *TX_COLUMNS, "old_date"),
        "new-or-replaced-rows",
    )
    changed = _distinct_days(winners, "tx_date", "old_date")
    if not changed:
        return changed
    version = f"v-{uuid.uuid4().hex}"
    kept = history.where(_on(changed)).join(winners, "transaction_id", "left_anti")
    (
        kept.unionByName(winners.drop("old_date"))
        .hint("rebalance", "tx_date")
        .write.partitionBy("tx_date")
        .parquet(f"{history_dir}/rows/version={version}")
    )
    last = _table(spark, f"{history_dir}/changes", CHANGES).agg(F.max("merge")).first()[0] or 0
    entries = spark.createDataFrame([(last + 1, day, version) for day in changed], "merge bigint, tx_date string, version string")
    entries.withColumn("tx_date", F.col("tx_date").cast("date")).coalesce(1).write.mode("append").parquet(
        f"{history_dir}/changes"
    )
    return changed


def merge_files(spark: SparkSession, lines: DataFrame, history_dir: str, days_per_merge: int = 30) -> None:
    """Merge every file of ``lines`` that is not in the history yet, by the date in its name.

    A daily run finds one day of files and merges once.  A backlog is merged
    in slices of ``days_per_merge`` days; the result does not depend on it.
    """
    merged = _table(spark, f"{history_dir}/files", "file_path string")
    arrived = F.coalesce(F.try_to_date(raw_files.stem_of(F.col("file_path")), "yyyy-MM-dd").cast("string"), F.lit(""))
    paths = lines.select("file_path").distinct().join(merged, "file_path", "left_anti")
    pending = saved(paths.withColumn("arrived", arrived), "pending-files")
    days = _distinct_days(pending, "arrived")
    for start in range(0, len(days), days_per_merge):
        files = pending.where(F.col("arrived").isin(days[start : start + days_per_merge])).select("file_path")
        parsed = raw_files.parse_transaction_lines(lines.join(files, "file_path", "left_semi"))
        merge_rows(spark, drop_incomplete(parsed), history_dir)
        files.write.mode("append").parquet(f"{history_dir}/files")


def merge_transaction_history(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """The history of all daily files by event day, each transaction once over all files and feeds."""
    history_dir = history_dir or new_work_dir(spark, "transaction-history")
    merge_files(spark, tx_files(spark, base_dir), history_dir)
    return read_history(spark, history_dir)


# --- DuckDB statement of the same result ----------------------------------

MERGE_TRANSACTION_HISTORY_SQL = f"""WITH {PARSED_LINES_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY tx_datetime, customer_id, terminal_id, tx_amount,
            tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario) AS rn
  FROM parsed
  WHERE is_data AND transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
    AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
    AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL AND NOT isnan(tx_amount)
)
SELECT CAST(tx_datetime AS DATE) AS tx_date, transaction_id, tx_datetime, customer_id, terminal_id, tx_amount,
       tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario
FROM ranked WHERE rn = 1"""
