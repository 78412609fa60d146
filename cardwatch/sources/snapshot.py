"""Snapshots of relational sources into columnar files for the feature store."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range queries on a numeric column.

    Connection settings (user, password, driver) come from the caller.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def latest_version(spark: SparkSession, store: str) -> int:
    """The highest ``v=<n>`` folder of a store, 0 if there is none yet."""
    try:
        versions = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0
    return versions.agg(F.max("v")).first()[0] or 0


def snapshot_table(source: DataFrame, out_dir: str, event_time: str) -> str:
    """Write a source as the next version of a snapshot and return the version's folder.

    Rows are partitioned by event date, so lookups prune to the days they
    need, with a few files for each day.  A version holds just what the
    source held, so days that have gone from it are gone; older versions stay.
    """
    path = f"{out_dir}/v={latest_version(source.sparkSession, out_dir) + 1}"
    dated = source.withColumn("event_date", F.to_date(F.col(event_time)))
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return path
