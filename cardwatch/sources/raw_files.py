"""Raw daily transaction files: discovery, incremental selection and strict parsing.

Raw files are headerless CSV, one per feed and day, with a ``#`` header line.
They arrive either as text files (``read_raw_lines``) or already landed as a
table of ``(file_path, line_no, line)``; both feed the same operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.parsing import strict_double, strict_long, strict_timestamp, strip_one_cr
from cardwatch.functions.rows import evaluate_once
from cardwatch.schemas import TX_COLUMNS, TX_INTEGER_COLUMNS
from cardwatch.session import require_utc

DEFAULT_OUTPUT_ROOT = "/clean/tx"


def read_raw_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``(file_path, line)`` rows, one per line, in parallel over files."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def feed_of(path: Column) -> Column:
    """The directory name just above the file, e.g. ``feed-000``."""
    return F.element_at(F.split(path, "/"), -2)


def stem_of(path: Column) -> Column:
    """The last path segment up to its first dot: the dataset (day) name."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def output_path_of(path: Column, output_root: str = DEFAULT_OUTPUT_ROOT) -> Column:
    return F.concat(F.lit(output_root.rstrip("/") + "/"), feed_of(path), F.lit("/"), stem_of(path), F.lit(".parquet"))


def discover_inputs(lines: DataFrame, output_root: str = DEFAULT_OUTPUT_ROOT) -> DataFrame:
    """One row per raw file with its feed, stem, line count and the output it feeds."""
    files = lines.groupBy("file_path").agg(F.count("*").alias("n_lines"))
    path = F.col("file_path")
    return files.select(
        "file_path",
        feed_of(path).alias("feed"),
        stem_of(path).alias("stem"),
        "n_lines",
        output_path_of(path, output_root).alias("output_path"),
    )


def pending_inputs(inputs: DataFrame, written_paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Inputs whose output path is not exactly among the written outputs (anti join).

    Listing entries such as ``_SUCCESS`` or ``_temporary`` files never equal an
    output path, and an empty output still counts as written.
    """
    done = written_paths.select(F.col(path_col).alias("output_path")).distinct()
    return inputs.join(done, "output_path", "left_anti")


def data_line(line: Column) -> Column:
    """A line that carries data: not a ``#`` comment and not empty after one trailing CR is dropped."""
    stripped = strip_one_cr(line)
    return ~stripped.startswith("#") & (stripped != "")


def parse_fields(line: Column) -> dict[str, Column]:
    """The nine typed fields of a raw line: split on every comma, strict per type, bad or missing → NULL."""
    fields = F.split(strip_one_cr(line), ",", -1)
    out = {}
    for i, name in enumerate(TX_COLUMNS):
        text = F.get(fields, i)
        if name in TX_INTEGER_COLUMNS:
            out[name] = strict_long(text)
        elif name == "tx_amount":
            out[name] = strict_double(text)
        else:
            out[name] = strict_timestamp(text)
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its origin, whether it carries data (``is_data``) and its typed fields."""
    require_utc(lines.sparkSession)
    parsed = parse_fields(F.col("line"))
    origin = [c for c in ("file_path", "line_no") if c in lines.columns]
    is_data = data_line(F.col("line")).alias("is_data")
    return evaluate_once(lines.select(*origin, is_data, *[parsed[c].alias(c) for c in TX_COLUMNS]))


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Every data line as one typed row (nothing dropped, nothing de-duplicated)."""
    return parse_lines(lines.where(data_line(F.col("line")))).drop("is_data")


def read_transactions_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless transaction CSV files with the fixed schema; ``#`` lines are skipped, bad fields become NULL."""
    from cardwatch.schemas import TX_SCHEMA

    return (
        spark.read.schema(TX_SCHEMA)
        .option("comment", "#")
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(paths)
    )


def list_input_files(spark: SparkSession, directory: str, pattern: str = "*.txt") -> DataFrame:
    """The raw files below a folder with their size and modification time, without reading their content."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(directory)
        .select("path", "length", "modificationTime")
    )
    path = F.col("path")
    return listing.select(
        path.alias("file_path"), feed_of(path).alias("feed"), stem_of(path).alias("stem"), "length", "modificationTime"
    )


def read_csv_with_header(spark: SparkSession, path: str, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """A CSV file with a header row and inferred types; the named columns are parsed as dates."""
    df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    return df.withColumns({c: F.to_date(F.col(c)) for c in date_columns})


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """CSV files that each begin with a line of column names, read with given types.

    No pass over the data is spent on guessing types, and a column keeps its
    type whatever a single export holds.  Empty fields are NULL.  A file whose
    header has other names or another order, or a field that is not of its
    type, stops the read instead of becoming NULL.
    """
    options = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST", "dateFormat": "yyyy-MM-dd"}
    return spark.read.schema(schema).options(**options).csv(path)
