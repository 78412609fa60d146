"""The daily cleaning job: raw files → complete, de-duplicated rows, one dataset per feed and day.

The job is incremental: a file whose output is already listed (or already
written by an earlier run) is skipped, and each run replaces only the
(feed, day) partitions it produces.  Per-file counts are written beside the
data as an audit table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.rows import evaluate_once
from cardwatch.operators.transactions import SCHEMA_ORDER, dedupe_by_key, is_complete
from cardwatch.schemas import TX_COLUMNS
from cardwatch.session import new_work_dir, path_exists, saved
from cardwatch.sources import raw_files
from cardwatch.sources.tables import read_table


def tx_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tx_files")


def parse_transaction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_files.parse_transaction_lines(tx_files(spark, base_dir))


def discover_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_files.discover_inputs(tx_files(spark, base_dir))


def pending_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = raw_files.discover_inputs(tx_files(spark, base_dir))
    outputs = read_table(spark, base_dir, "clean_outputs")
    return raw_files.pending_inputs(inputs, outputs).select("file_path", "output_path")


def audit_counts(parsed: DataFrame) -> DataFrame:
    """Per file: all lines, data lines, complete rows, kept rows (distinct ids of complete rows), distinct ids.

    Distinct counts are taken by grouping (file, id) once instead of two
    distinct aggregates, so no row is expanded.
    """
    flagged = evaluate_once(
        parsed.select(
            "file_path",
            "is_data",
            "transaction_id",
            (F.col("is_data") & F.coalesce(is_complete(), F.lit(False))).alias("is_complete"),
        )
    )
    per_file = flagged.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if("is_complete").alias("complete_rows"),
    )
    per_id = (
        flagged.where(F.col("is_data") & F.col("transaction_id").isNotNull())
        .groupBy("file_path", "transaction_id")
        .agg(F.bool_or("is_complete").alias("any_complete"))
        .groupBy("file_path")
        .agg(F.count_if("any_complete").alias("kept_rows"), F.count("*").alias("distinct_ids"))
    )
    return per_file.join(per_id, "file_path", "left").select(
        "file_path",
        "lines",
        "data_lines",
        "complete_rows",
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
    )


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_counts(raw_files.parse_lines(tx_files(spark, base_dir)))


def clean_lines(parsed: DataFrame) -> DataFrame:
    """Drop incomplete rows, keep one row per transaction id within each file."""
    complete = parsed.where("is_data").drop("is_data", "line_no").where(is_complete())
    kept = dedupe_by_key(complete, ["file_path", "transaction_id"], SCHEMA_ORDER)
    path = F.col("file_path")
    return kept.select(
        "file_path",
        F.try_to_date(raw_files.stem_of(path), "yyyy-MM-dd").alias("source_date"),
        *TX_COLUMNS,
        raw_files.feed_of(path).alias("feed"),
    )


def _pending(
    spark: SparkSession, inputs: DataFrame, listed_outputs: DataFrame, out_dir: str, output_root: str
) -> DataFrame:
    """Paths of the inputs that are neither listed as cleaned nor in this job's own per-file audit table.

    The audit is appended after the data of a run is written, so a run that
    stopped in between is simply cleaned again, replacing its own partitions.
    """
    done = listed_outputs.select("path")
    if path_exists(spark, f"{out_dir}/audit"):
        audited = spark.read.parquet(f"{out_dir}/audit").select("file_path").distinct()
        done = done.union(audited.select(raw_files.output_path_of(F.col("file_path"), output_root)))
    return saved(raw_files.pending_inputs(inputs, done).select("file_path"), "pending-files")


def _write_cleaned(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean the lines into ``out_dir`` and return the rows written; no lines, no change.

    Lines are parsed once, for the data and the audit.
    """
    parsed = saved(raw_files.parse_lines(lines), "parsed-lines")
    if parsed.isEmpty():
        return clean_lines(parsed).drop("feed")
    # Rebalancing by dataset lets adaptive execution write a few right-sized files per feed and day
    # (splitting a very large day) instead of one small file per task in every partition.
    cleaned = clean_lines(parsed).hint("rebalance", "feed", "source_date")
    (
        cleaned.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "source_date")
        .parquet(f"{out_dir}/data")
    )
    audit = saved(audit_counts(parsed), "audit")
    audit.write.mode("append").parquet(f"{out_dir}/audit")
    result = spark.read.parquet(f"{out_dir}/data").join(audit, "file_path", "left_semi")
    return result.select("file_path", "source_date", *TX_COLUMNS)


def run_clean_daily_files(
    spark: SparkSession,
    lines: DataFrame,
    listed_outputs: DataFrame,
    out_dir: str,
    output_root: str = raw_files.DEFAULT_OUTPUT_ROOT,
) -> DataFrame:
    """Clean every pending file and write it; returns the rows written by this run.

    ``out_dir/data`` is partitioned by feed and day and written with dynamic
    partition overwrite, so only the partitions of this run are replaced.
    ``out_dir/audit`` receives the per-file counts.  A rerun finds the
    partitions already written and does nothing for them.
    """
    pending = _pending(spark, raw_files.discover_inputs(lines, output_root), listed_outputs, out_dir, output_root)
    return _write_cleaned(spark, lines.join(pending, "file_path", "left_semi"), out_dir)


def run_clean_text_files(
    spark: SparkSession,
    folder: str,
    listed_outputs: DataFrame,
    out_dir: str,
    output_root: str = raw_files.DEFAULT_OUTPUT_ROOT,
) -> DataFrame:
    """The same for text files below ``folder``: their listing tells which are pending, and only those are read.

    The paths of one run's files pass through the Spark driver, as they do in
    every file scan.
    """
    inputs = raw_files.list_input_files(spark, folder).withColumn(
        "output_path", raw_files.output_path_of(F.col("file_path"), output_root)
    )
    paths = [row["file_path"] for row in _pending(spark, inputs, listed_outputs, out_dir, output_root).collect()]
    nothing = spark.createDataFrame([], "file_path string, line string")
    return _write_cleaned(spark, raw_files.read_raw_lines(spark, paths) if paths else nothing, out_dir)


def clean_daily_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the pending raw files of ``base_dir`` into ``out_dir`` (a new folder below the checkpoint root by default)."""
    out_dir = out_dir or new_work_dir(spark, "clean-daily-files")
    return run_clean_daily_files(
        spark, tx_files(spark, base_dir), read_table(spark, base_dir, "clean_outputs"), out_dir
    )


# --- DuckDB statements of the same results --------------------------------

_STRIPPED = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

PARSED_LINES_SQL = f"""
lines AS (SELECT file_path, line_no, line, {_STRIPPED} AS s FROM tx_files),
flds AS (SELECT file_path, line_no, line, s, NOT starts_with(s, '#') AND s <> '' AS is_data,
                string_split(s, ',') AS f FROM lines),
parsed AS (
  SELECT file_path, line_no, is_data,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS tx_datetime,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS terminal_id,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS tx_amount,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS tx_time_seconds,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS tx_time_days,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS tx_fraud,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS tx_fraud_scenario
  FROM flds
)"""

_COMPLETE = """transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL
  AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_time_seconds IS NOT NULL
  AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL AND NOT isnan(tx_amount)"""

PARSE_TRANSACTION_LINES_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT * EXCLUDE (is_data) FROM parsed WHERE is_data"""

_INPUTS = """
inputs AS (
  SELECT file_path, split_part(file_path, '/', -2) AS feed,
         split_part(split_part(file_path, '/', -1), '.', 1) AS stem, count(*) AS n_lines
  FROM tx_files GROUP BY file_path
)"""

DISCOVER_INPUTS_SQL = f"""WITH {_INPUTS}
SELECT file_path, feed, stem, n_lines, '/clean/tx/' || feed || '/' || stem || '.parquet' AS output_path FROM inputs"""

PENDING_INPUTS_SQL = f"""WITH {_INPUTS}
SELECT file_path, '/clean/tx/' || feed || '/' || stem || '.parquet' AS output_path FROM inputs
WHERE '/clean/tx/' || feed || '/' || stem || '.parquet' NOT IN (SELECT path FROM clean_outputs)"""

CLEANING_AUDIT_SQL = f"""WITH {PARSED_LINES_SQL},
flag AS (SELECT *, is_data AND coalesce({_COMPLETE}, false) AS is_complete FROM parsed)
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_complete) AS complete_rows,
       count(DISTINCT transaction_id) FILTER (WHERE is_complete) AS kept_rows,
       count(DISTINCT transaction_id) FILTER (WHERE is_data) AS distinct_ids
FROM flag GROUP BY file_path"""

CLEAN_DAILY_FILES_SQL = f"""WITH {PARSED_LINES_SQL}, {_INPUTS},
pend AS (SELECT file_path FROM inputs
         WHERE '/clean/tx/' || feed || '/' || stem || '.parquet' NOT IN (SELECT path FROM clean_outputs)),
ok AS (SELECT * FROM parsed WHERE is_data AND {_COMPLETE} AND file_path IN (SELECT file_path FROM pend)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_path, transaction_id ORDER BY tx_datetime, customer_id,
                  terminal_id, tx_amount, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario) AS rn FROM ok)
SELECT file_path, CAST(split_part(split_part(file_path, '/', -1), '.', 1) AS DATE) AS source_date,
       transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
       tx_fraud, tx_fraud_scenario
FROM ranked WHERE rn = 1"""
