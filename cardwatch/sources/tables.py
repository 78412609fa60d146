"""Named Parquet tables below one base folder (any Hadoop file system URI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import require_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst pushes later filters and projections into the scan.

    Tables with times are read in a UTC session only.
    """
    table = spark.read.parquet(table_path(base_dir, name))
    if "timestamp" in dict(table.dtypes).values():
        require_utc(spark)
    return table
