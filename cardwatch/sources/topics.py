"""Message topics as stream sources: Kafka on a cluster, or files holding a captured topic.

Both deliver the same columns (key, value, topic, partition, offset,
timestamp, timestampType) and cap each micro-batch at a number of records.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import new_work_dir

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

MAX_RECORDS_PER_BATCH = 30000


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_records_per_batch: int = MAX_RECORDS_PER_BATCH,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic from its earliest offset, at most ``max_records_per_batch`` records per batch.

    Needs the Kafka connector on the classpath; connection and login settings
    come from the caller through ``options``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(max_records_per_batch))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def land_topic_files(
    messages: DataFrame,
    out_dir: str,
    max_records_per_file: int = MAX_RECORDS_PER_BATCH,
    order: tuple[str, ...] = ("timestamp", "partition", "offset"),
    mode: str = "overwrite",
) -> None:
    """Write captured records as Parquet files of at most ``max_records_per_file`` rows, in arrival order.

    Read back with ``read_topic_files`` and one file per trigger, each
    micro-batch holds at most that many records.  The range partitioning
    keeps arrival order across files while many tasks write in parallel; the
    number of ranges follows the records, not the cores.
    """
    ordered = messages.repartitionByRange(_files(messages, max_records_per_file), *order).sortWithinPartitions(*order)
    ordered.write.mode(mode).option("maxRecordsPerFile", max_records_per_file).parquet(out_dir)


def land_topic_parts(
    messages: DataFrame,
    out_dir: str,
    parts: int,
    files_per_batch: int,
    max_records_per_file: int,
    order: tuple[str, ...] = ("timestamp", "partition", "offset"),
) -> None:
    """Land captured records like ``land_topic_files``, dealt to at most ``parts`` folders ``part=0``, ``part=1`` ...

    Each folder is a stream of its own.  The files of one micro-batch follow
    each other in time, whatever the number of parts.
    """
    ranged = messages.repartitionByRange(_files(messages, max_records_per_file), *order)
    dealt = ranged.withColumn("part", F.floor(F.spark_partition_id() / files_per_batch).cast("int") % parts)
    ordered = dealt.sortWithinPartitions("part", *order)
    ordered.write.mode("overwrite").partitionBy("part").option("maxRecordsPerFile", max_records_per_file).parquet(out_dir)


def _files(messages: DataFrame, max_records: int) -> int:
    """Ranges are cut from a sample and differ in size, so there are a quarter more than full files."""
    return max(1, math.ceil(1.25 * messages.count() / max_records))


def land_in_time_order(
    messages: DataFrame,
    out_dir: str,
    max_records_per_file: int = MAX_RECORDS_PER_BATCH,
    order: tuple[str, ...] = ("timestamp", "partition", "offset"),
) -> None:
    """Append captured records so that a file stream reads them in arrival order.

    A file stream takes files by the time they were written.  The records are
    ordered by all tasks together, into one slice per file; then the slices
    are written one after the other.
    """
    spark = messages.sparkSession
    slices = new_work_dir(spark, "topic-slices")
    ranged = messages.repartitionByRange(_files(messages, max_records_per_file), *order)
    ranged.withColumn("slice", F.spark_partition_id()).write.partitionBy("slice").parquet(slices)
    numbers = spark.read.parquet(slices).select("slice").distinct().orderBy("slice").collect() if messages.take(1) else []
    for row in numbers:
        own = spark.read.schema(messages.schema).parquet(f"{slices}/slice={row['slice']}").coalesce(1)
        own.sortWithinPartitions(*order).write.mode("append").option("maxRecordsPerFile", max_records_per_file).parquet(out_dir)


def read_topic_files(spark: SparkSession, path: str, files_per_trigger: int = 1, schema=TOPIC_SCHEMA) -> DataFrame:
    """Stream the files of a landed topic, ``files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
