"""Structured Streaming jobs over the transaction topic and the request stream.

Every micro-batch is handled by ``foreachBatch`` and writes its outputs into
folders named by batch id, replacing them if the batch is replayed after a
failure; together with the checkpoint this makes each job exactly once.
Cross-batch de-duplication reads the per-batch winners back and keeps the
earliest message per transaction id, so the result does not depend on how
the stream was cut into batches.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.numeric import fixed_margin, sigmoid
from cardwatch.operators import requests as rq
from cardwatch.operators import terminals
from cardwatch.operators.runs import THROUGHPUT_KEY
from cardwatch.schemas import TX_COLUMNS
from cardwatch.session import path_exists
from cardwatch.streaming import messages as msg


# Streams that one topic is dealt to; each runs its own micro-batches, so short ones do not wait for each other.
PARALLEL_STREAMS = 8


def ingest_raw(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append every raw record to a Parquet table exactly once (file sink plus checkpoint), then stop."""
    query = (
        source.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def score_fixed(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Fixed logistic formula with the terminal rate from ``profile`` (0 when absent) and the UTC hour."""
    enriched = terminals.enrich_terminal_risk(rows, profile.select("terminal_id", "percent_fraud_on_terminal"), 0.0)
    margin = fixed_margin(
        F.col("tx_amount"), F.col("percent_fraud_on_terminal").cast("double"), F.hour("tx_datetime").cast("double")
    )
    return enriched.withColumn("probability", sigmoid(margin)).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")
    )


class TransactionBatchWriter:
    """Handles one micro-batch of typed records of the transaction topic.

    Writes the quarantine rows, the batch's earliest row per transaction
    id, optionally its scores and keyed output records, and the batch's
    throughput: raw records over the seconds from receiving the batch to
    finishing its writes.
    """

    def __init__(
        self,
        out_dir: str,
        scorer: Callable[[DataFrame], DataFrame] | None = None,
        run_id: str | None = None,
        experiment: str = "stream-inference",
        batch_local_rates: bool = False,
    ):
        self.out_dir = out_dir
        self.scorer = scorer
        self.run_id = run_id or uuid.uuid4().hex
        self.experiment = experiment
        self.batch_local_rates = batch_local_rates

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.out_dir}/{name}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = time.perf_counter()
        spark = batch.sparkSession
        # Records are decoded once; the quarantine write fills the cache and counts the raw records.
        seen = Observation(f"batch-{self.run_id}-{batch_id}")
        records = batch.observe(seen, F.count(F.lit(1)).alias("records")).persist(StorageLevel.MEMORY_AND_DISK)
        msg.quarantined(records).write.mode("overwrite").parquet(self._path("quarantine", batch_id))
        kept = msg.earliest_per_transaction(msg.good(records))
        if self.batch_local_rates:
            # Both sides come from the records that are cached already.
            kept = score_fixed(kept, terminals.terminal_fraud_profile(kept))
        if self.scorer is not None:
            kept = self.scorer(kept)
            # The keyed output records travel with the kept rows; the published topic is their projection.
            kept = kept.withColumns(msg.prediction_record_columns())
        kept.write.mode("overwrite").parquet(self._path("candidates", batch_id))
        records.unpersist()
        count = seen.get["records"]
        seconds = time.perf_counter() - started
        tps = count / seconds if seconds > 0 else None
        spark.range(0, 1, 1, 1).select(
            F.lit(self.experiment).alias("experiment"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(THROUGHPUT_KEY).alias("key"),
            F.lit(batch_id).cast("int").alias("step"),
            F.lit(tps).cast("double").alias("value"),
            F.lit(count).cast("long").alias("records"),
            F.lit(seconds).cast("double").alias("seconds"),
            F.current_timestamp().alias("logged_at"),
        ).write.mode("overwrite").parquet(self._path("throughput", batch_id))


def typed_records(source: DataFrame) -> DataFrame:
    """The messages of a stream, decoded, typed and repaired, bad ones with their reason."""
    return msg.typed(msg.classify(msg.decode(source.select("value", "partition", "offset", "timestamp"))))


def run_side_by_side(
    sources: Iterable[DataFrame], handlers: Sequence[Callable[[DataFrame, int], None]], checkpoint_dirs: Sequence[str]
) -> None:
    """Process everything available in several streams at a time, then stop; if one fails, all stop."""
    queries = []
    try:
        for source, handler, checkpoint_dir in zip(sources, handlers, checkpoint_dirs, strict=True):
            writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_transaction_stream(source: DataFrame, writer: TransactionBatchWriter, checkpoint_dir: str) -> None:
    """Process everything available, batch by batch, then stop; a rerun resumes from the checkpoint."""
    run_side_by_side([typed_records(source)], [writer], [checkpoint_dir])


def run_transaction_streams(sources: Sequence[DataFrame], writer: TransactionBatchWriter, checkpoint_dir: str) -> None:
    """Process the parts of a topic at the same time, each as its own stream with its own checkpoint.

    The batches of part ``k`` are numbered ``k``, ``k + PARALLEL_STREAMS`` and
    so on, so a replayed batch still replaces its own output only.
    """

    def numbered(part: int) -> Callable[[DataFrame, int], None]:
        return lambda batch, batch_id: writer(batch, batch_id * PARALLEL_STREAMS + part)

    parts = range(len(sources))
    # A stream starts as soon as its columns are built, while those of the next are.
    records = (typed_records(source) for source in sources)
    run_side_by_side(records, [numbered(part) for part in parts], [f"{checkpoint_dir}/{part}" for part in parts])


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame] | None:
    if not path_exists(spark, f"{out_dir}/compacted"):
        return None
    versions = spark.read.parquet(f"{out_dir}/compacted").select("upto").distinct().collect()
    if not versions:
        return None
    upto = max(r["upto"] for r in versions)
    return upto, spark.read.parquet(f"{out_dir}/compacted/upto={upto}")


def current_candidates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept rows so far: the latest compacted snapshot plus the batches written after it."""
    candidates = spark.read.parquet(f"{out_dir}/candidates")
    snapshot = _latest_snapshot(spark, out_dir)
    if snapshot is None:
        return candidates.drop("batch_id")
    upto, rows = snapshot
    newer = candidates.where(F.col("batch_id") > upto).drop("batch_id")
    return rows.unionByName(newer, allowMissingColumns=True)


def compact_candidates(spark: SparkSession, out_dir: str) -> int:
    """Fold every batch written so far into one snapshot with the earliest row per transaction id.

    The snapshot is a new folder named by the last batch it covers, so a
    failed compaction leaves the previous one in use; the final views then
    read the snapshot and only the batches after it.  Of streams that run side
    by side, the slowest decides how far the snapshot goes, since its next
    batch has a lower number than the last ones of the others.
    """
    candidates = spark.read.parquet(f"{out_dir}/candidates")
    last = {part: part - PARALLEL_STREAMS for part in range(PARALLEL_STREAMS)}
    for row in candidates.groupBy((F.col("batch_id") % PARALLEL_STREAMS).alias("part")).agg(F.max("batch_id").alias("last")).collect():
        last[row["part"]] = row["last"]
    upto = min(last.values()) + PARALLEL_STREAMS - 1
    snapshot = _latest_snapshot(spark, out_dir)
    since = snapshot[0] if snapshot else -1
    if upto == since:
        return upto
    rows = candidates.where((F.col("batch_id") > since) & (F.col("batch_id") <= upto)).drop("batch_id")
    if snapshot:
        rows = snapshot[1].unionByName(rows, allowMissingColumns=True)
    msg.earliest_per_transaction(rows).write.mode("overwrite").parquet(f"{out_dir}/compacted/upto={upto}")
    return upto


def publish_once(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> None:
    """Append new keyed output records to ``published``, each key once over all batches, then stop.

    A message that is sent again in a later batch adds no record: new keys are
    compared with those published before.  A replayed batch replaces its own
    records.
    """

    def publish(records: DataFrame, batch_id: int) -> None:
        new = records.dropDuplicates(["key"])
        if batch_id:
            earlier = records.sparkSession.read.parquet(f"{out_dir}/published").where(F.col("batch_id") < batch_id)
            new = new.join(earlier.select("key"), "key", "left_anti")
        new.write.mode("overwrite").parquet(f"{out_dir}/published/batch_id={batch_id}")

    records = spark.readStream.schema("key binary, value binary").parquet(f"{out_dir}/candidates/batch_id=*")
    run_side_by_side([records], [publish], [checkpoint_dir])


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every keyed output record that was published."""
    return spark.read.parquet(f"{out_dir}/published").select("key", "value")


def batch_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scores of each batch's kept rows with that batch's own terminal rates."""
    return spark.read.parquet(f"{out_dir}/candidates").select(
        "batch_id", "transaction_id", "percent_fraud_on_terminal", "probability", "prediction"
    )


def kept_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per transaction id over the whole stream: the earliest message, then lower partition and offset."""
    candidates = current_candidates(spark, out_dir).select(*TX_COLUMNS, "timestamp", "partition", "offset")
    return msg.earliest_per_transaction(candidates)


def final_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept messages without their time of arrival."""
    return kept_messages(spark, out_dir).select(*TX_COLUMNS, "partition", "offset")


def final_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prediction of each transaction's kept message (earliest), one per transaction id."""
    preds = current_candidates(spark, out_dir)
    best = preds.groupBy("transaction_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "prediction", "probability")).alias("b")
    )
    return best.select("transaction_id", F.col("b.prediction").alias("prediction"), F.col("b.probability").alias("probability"))


def throughput(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/throughput").drop("batch_id")


# --- De-duplication within a bound --------------------------------------------

UNIQUE_ROWS = (
    "transaction_id long, tx_datetime timestamp, customer_id long, terminal_id long, tx_amount double, tx_time_seconds long,"
    " tx_time_days long, tx_fraud long, tx_fraud_scenario long, partition int, offset long, timestamp timestamp"
)


def unique_writer(out_dir: str, bound_seconds: int) -> Callable[[DataFrame, int], None]:
    """Append each transaction once: a repeat within ``bound_seconds`` after the row that was kept is dropped.

    The source has to deliver messages in the order of their ``timestamp``.
    What a batch must remember are the rows written within the bound before
    it.  The output is kept by day, so only the last days are read, however
    long the stream runs; older ids are forgotten and may come again.  A
    replayed batch replaces its own rows, and a rerun resumes from the
    checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # What is kept here has the few partitions of the input, not those of a shuffle.
        records = msg.good(batch).persist(StorageLevel.MEMORY_AND_DISK)
        rows = msg.earliest_per_transaction(records)
        first = records.agg(F.unix_seconds(F.min("timestamp"))).first()[0]
        if first is not None:
            days = range((first - bound_seconds) // 86400, first // 86400 + 1)
            paths = [path for day in days if path_exists(spark, path := f"{out_dir}/day={day}")]
            new = rows
            if paths:
                since = F.timestamp_seconds(F.lit(first - bound_seconds))
                kept = spark.read.option("basePath", out_dir).parquet(*paths).where(F.col("timestamp") >= since)
                kept = kept.where(F.col("batch_id") < batch_id).select("transaction_id", "timestamp")
                near = F.expr(f"r.transaction_id = k.transaction_id and r.timestamp <= k.timestamp + interval {bound_seconds} seconds")
                new = rows.alias("r").join(kept.alias("k"), near, "left_anti")
            placed = new.select(
                *TX_COLUMNS,
                "partition",
                "offset",
                "timestamp",
                F.floor(F.unix_seconds("timestamp") / 86400).alias("day"),
                F.lit(batch_id).alias("batch_id"),
            )
            writer = placed.hint("rebalance", "day").write.partitionBy("day", "batch_id")
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out_dir)
        records.unpersist()

    return write


def run_unique_stream(source: DataFrame, out_dir: str, checkpoint_dir: str, bound_seconds: int = 3600) -> None:
    """Append each transaction of a stream once, see ``unique_writer``; then stop."""
    run_side_by_side([typed_records(source)], [unique_writer(out_dir, bound_seconds)], [checkpoint_dir])


def run_unique_streams(sources: Sequence[DataFrame], out_dir: str, checkpoint_dir: str, bound_seconds: int = 3600) -> None:
    """The same for several streams at a time; the messages of a transaction have to come on one of them."""
    parts = range(len(sources))
    run_side_by_side(
        [typed_records(source) for source in sources],
        [unique_writer(f"{out_dir}/part={part}", bound_seconds) for part in parts],
        [f"{checkpoint_dir}/{part}" for part in parts],
    )


def unique_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], UNIQUE_ROWS)
    return spark.read.schema(UNIQUE_ROWS).parquet(out_dir).drop("part")


# --- Request counters --------------------------------------------------------

ANSWERED = "replica string, request_id long, received_at timestamp, is_reset boolean, pred int, hour long, batch_id long, day long"


def answered_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their answer, and the hour (since 1970) they came in."""
    scored = rq.fixed_prediction(rq.validate_requests(requests)).where(F.col("error").isNull())
    return scored.select(
        "replica",
        "request_id",
        "received_at",
        (F.col("terminal_id") == rq.RESET_TERMINAL).alias("is_reset"),
        "pred",
        F.floor(F.unix_seconds("received_at") / 3600).alias("hour"),
    )


def hourly_counters(answered: DataFrame) -> DataFrame:
    """Per replica and hour: requests, zero answers, and the requests after the hour's last reset (all without one).

    A request that was logged twice counts once.  Everything is aggregated
    before it is shuffled by replica, so a busy one costs no task more.
    """
    keys, place = ["replica", "hour"], F.struct("received_at", "request_id")
    unique = answered.dropDuplicates(["request_id"])
    resets = unique.where("is_reset").groupBy(keys).agg(F.max(place).alias("reset"))
    return unique.join(resets, keys, "left").groupBy(keys).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("pred") == 0).alias("zero_answered"),
        F.count_if(F.col("reset").isNull() | (place > F.col("reset"))).alias("since_reset"),
        F.count("reset").cast("boolean").alias("has_reset"),
    )


def run_counter_stream(source: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep hourly counters up to date; a batch counts again only the hours that its requests came in.

    Requests may be late by any time: their hour is counted anew.  A
    replayed batch replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Requests are kept by day, so a batch lists and reads its own days only, however long the stream runs.
        new = answered_requests(batch).withColumn("day", F.floor(F.col("hour") / 24)).persist(StorageLevel.MEMORY_AND_DISK)
        days = [row["day"] for row in new.select("day").distinct().collect()]
        placed = new.withColumn("batch_id", F.lit(batch_id)).repartition("day").write.partitionBy("day", "batch_id")
        placed.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{out_dir}/answered")
        new.unpersist()
        reader = batch.sparkSession.read.schema(ANSWERED).option("basePath", f"{out_dir}/answered")
        paths = [f"{out_dir}/answered/day={day}" for day in days]
        answered = reader.parquet(*paths) if paths else batch.sparkSession.createDataFrame([], ANSWERED)
        touched = answered.where(F.col("batch_id") == batch_id).select("day", "hour").distinct()
        counters = hourly_counters(answered.join(touched, ["day", "hour"], "left_semi"))
        counters.write.mode("overwrite").parquet(f"{out_dir}/counters/batch_id={batch_id}")

    run_side_by_side([source], [write], [checkpoint_dir])


def final_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counters of every replica, from the latest count of each of its hours."""
    values = ["requests", "zero_answered", "since_reset", "has_reset"]
    hours = spark.read.parquet(f"{out_dir}/counters").groupBy("replica", "hour")
    latest = hours.agg(F.max_by(F.struct(*values), "batch_id").alias("b")).select("replica", "hour", "b.*")
    last_reset = F.max(F.when(F.col("has_reset"), F.col("hour"))).over(Window.partitionBy("replica"))
    counted = F.col("last_reset").isNull() | (F.col("hour") >= F.col("last_reset"))
    return latest.withColumn("last_reset", last_reset).groupBy("replica").agg(
        F.sum("requests").alias("requests"),
        F.sum("zero_answered").alias("zero_answered"),
        F.sum(F.when(counted, F.col("since_reset")).otherwise(0)).alias("alert_count"),
    )
