"""Streaming jobs over the transaction topic and the request log.

The captured topic tables are landed as files of at most 30,000 records and
read as a stream, one file per micro-batch; on a cluster the same jobs take
``read_kafka_stream`` as their source.  Every job keeps its checkpoint and
outputs below one work folder, so a rerun resumes where the last run stopped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.ml.fraud import FraudScorer
from cardwatch.operators import baseline, runs, terminals
from cardwatch.operators.transactions import SCHEMA_ORDER, base_transactions, dedupe_by_key, drop_incomplete, with_hour
from cardwatch.schemas import MODEL_FEATURES
from cardwatch.session import new_work_dir, path_exists, saved
from cardwatch.sources.tables import read_table
from cardwatch.sources.topics import MAX_RECORDS_PER_BATCH, land_in_time_order, land_topic_files, land_topic_parts, read_topic_files
from cardwatch.streaming import jobs
from cardwatch.streaming import messages as msg

REQUEST_SCHEMA = "request_id long, received_at timestamp, replica string, body string"


def _written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end; what an interrupted run left is written anew."""
    return path_exists(spark, f"{path}/_SUCCESS")


# Landed files are of one size on any cluster; a micro-batch reads at most so many.
FILES_PER_BATCH = 3


def topic_source(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    """The captured topic as a file stream, landed once per work folder (a rerun reuses the same files).

    Each trigger reads ``FILES_PER_BATCH`` files, 30,000 records at most.
    """
    if not _written(spark, f"{work}/topic"):
        land_topic_files(read_table(spark, base_dir, "tx_messages"), f"{work}/topic", MAX_RECORDS_PER_BATCH // FILES_PER_BATCH)
    return read_topic_files(spark, f"{work}/topic", files_per_trigger=FILES_PER_BATCH)


def run_topic(spark: SparkSession, base_dir: str, work: str, writer: jobs.TransactionBatchWriter) -> None:
    """Put the captured topic through ``writer``, 30,000 records at most in a micro-batch, as streams side by side.

    The topic is landed once per work folder; a rerun resumes every stream.
    """
    topic = f"{work}/topic"
    if not _written(spark, topic):
        messages, size = read_table(spark, base_dir, "tx_messages"), MAX_RECORDS_PER_BATCH // FILES_PER_BATCH
        land_topic_parts(messages, topic, jobs.PARALLEL_STREAMS, FILES_PER_BATCH, size)
        if not path_exists(spark, f"{topic}/part=0"):
            # A topic without messages is one empty file, so that its results are empty tables.
            land_topic_files(messages, f"{topic}/part=0", size)
    folders = [f"{topic}/part={part}" for part in range(jobs.PARALLEL_STREAMS)]
    sources = [read_topic_files(spark, folder, FILES_PER_BATCH) for folder in folders if path_exists(spark, folder)]
    jobs.run_transaction_streams(sources, writer, f"{work}/checkpoint")


def saved_profile(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Terminal profile of the clean card transactions, as the scoring jobs keep it.

    With a work folder the profile is written once and read back, so each
    micro-batch joins a small saved table instead of recomputing it.
    """
    base = base_transactions(read_table(spark, base_dir, "card_tx"))
    profile = terminals.terminal_fraud_profile(base).select("terminal_id", "percent_fraud_on_terminal")
    if work is None:
        return profile
    if not _written(spark, f"{work}/profile"):
        profile.write.mode("overwrite").parquet(f"{work}/profile")
    return spark.read.parquet(f"{work}/profile")


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.decode_messages(read_table(spark, base_dir, "tx_messages"))


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.quarantined(msg.classify(msg.decode(read_table(spark, base_dir, "tx_messages"))))


def stream_ingest_raw(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "ingest-raw")
    jobs.ingest_raw(spark, topic_source(spark, base_dir, work), f"{work}/raw", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/raw")


def stream_clean_messages(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "clean-stream")
    writer = jobs.TransactionBatchWriter(f"{work}/out")
    run_topic(spark, base_dir, work, writer)
    return jobs.final_clean(spark, f"{work}/out")


def land_by_transaction(messages: DataFrame, out_dir: str) -> None:
    """Land a captured topic in folders ``part=0``, ``part=1`` ..., each in order of arrival.

    All messages of a transaction are in one part, so repeats can be found in
    every part on its own.
    """
    spark = messages.sparkSession
    parts = max(1, min(jobs.PARALLEL_STREAMS, messages.count() // MAX_RECORDS_PER_BATCH))
    part = F.pmod(F.xxhash64("__t_transaction_id"), F.lit(parts)).cast("int").alias("part")
    dealt = new_work_dir(spark, "dealt-topic")
    msg.classify(msg.decode(messages)).select(*messages.columns, part).write.partitionBy("part").parquet(dealt)

    def land(number: int) -> None:
        if path_exists(spark, f"{dealt}/part={number}"):
            own = spark.read.schema(messages.schema).parquet(f"{dealt}/part={number}")
            land_in_time_order(own, f"{out_dir}/part={number}")

    with ThreadPoolExecutor(parts) as pool:
        list(pool.map(land, range(parts)))


def stream_dedupe_watermark(spark: SparkSession, base_dir: str, work: str | None = None, bound_seconds: int = 3600) -> DataFrame:
    """Each transaction of the stream once, as long as its repeats come within an hour; older ids are forgotten."""
    work = work or new_work_dir(spark, "unique-stream")
    # The copy of the topic counts once it is complete.
    if not _written(spark, f"{work}/landed"):
        topic = new_work_dir(spark, "ordered-topic")
        land_by_transaction(read_table(spark, base_dir, "tx_messages"), topic)
        spark.createDataFrame([(topic,)], "path string").write.mode("overwrite").parquet(f"{work}/landed")
    topic = spark.read.parquet(f"{work}/landed").first()["path"]
    parts = [part for part in range(jobs.PARALLEL_STREAMS) if path_exists(spark, f"{topic}/part={part}")]
    sources = [read_topic_files(spark, f"{topic}/part={part}") for part in parts]
    jobs.run_unique_streams(sources, f"{work}/rows", f"{work}/checkpoint", bound_seconds)
    return jobs.unique_rows(spark, f"{work}/rows")


def stream_score_fixed(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    clean = stream_clean_messages(spark, base_dir, work)
    scored = jobs.score_fixed(clean, saved_profile(spark, base_dir))
    return scored.select("transaction_id", "percent_fraud_on_terminal", "probability", "prediction")


def _model_features(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """The four features of the fraud model; the terminal's percentage has exactly two decimals, 0 if there is none."""
    enriched = with_hour(terminals.enrich_terminal_risk(rows, profile, fill_percent=0.0))
    percent = F.round(F.col("percent_fraud_on_terminal").cast("double"), 2)
    return enriched.withColumn("percent_fraud_on_terminal", percent)


def _log_weeks(drifts: DataFrame, work: str) -> None:
    """One tracked run per week; a week is logged again only when more of its payments are known."""
    spark, history = drifts.sparkSession, f"{work}/run-history"
    weeks = drifts.groupBy("week").agg(F.avg(F.col("drifted").cast("int")).alias("drift_share"), F.max("n").alias("payments"))
    named = weeks.select(
        F.md5(F.concat(F.lit(f"{work}:"), F.col("week").cast("string"))).alias("run_id"),
        F.col("week").cast("string").alias("begin"),
        F.date_add("week", 6).cast("string").alias("end"),
        "drift_share",
        F.col("payments").cast("double").alias("payments"),
    )
    params = named
    if path_exists(spark, f"{history}/run_metrics"):
        known = spark.read.parquet(f"{history}/run_metrics").where("key = 'payments'")
        params = named.join(known, "run_id", "left_anti")
        named = named.join(known.select("run_id", F.col("value").alias("payments")), ["run_id", "payments"], "left_anti")
    experiment = F.lit("scoring-stream").alias("experiment")
    metrics = named.unpivot(["run_id"], ["drift_share", "payments"], "key", "value").select(
        experiment, "run_id", "key", F.lit(0).alias("step"), "value", F.current_timestamp().alias("logged_at")
    )
    params = params.unpivot(["run_id"], ["begin", "end"], "key", "value").select(experiment, "run_id", "key", "value")
    # Both are worked out before either is appended.
    runs.log_run(history, saved(metrics, "week-metrics"), saved(params, "week-parameters"))


def monitor_scoring_stream(spark: SparkSession, base_dir: str, work: str | None = None, threshold: float = 0.1) -> DataFrame:
    """Per week of arrival: how far the payments on the stream are from the model's training data, feature by feature.

    The training data's distributions are stored when the work folder is first
    used; every later run resumes the stream and compares with them.  Each
    week's share of drifted features goes to ``run-history`` in that folder.
    """
    work = work or new_work_dir(spark, "stream-monitor")
    profile = saved_profile(spark, base_dir, work)
    if not _written(spark, f"{work}/baseline"):
        stored = new_work_dir(spark, "training-distributions")
        training = _model_features(base_transactions(read_table(spark, base_dir, "card_tx")), profile)
        baseline.save_baseline(training, MODEL_FEATURES, stored)
        spark.createDataFrame([(stored,)], "path string").write.mode("append").parquet(f"{work}/baseline")
    stored = spark.read.parquet(f"{work}/baseline").first()["path"]

    run_topic(spark, base_dir, work, jobs.TransactionBatchWriter(f"{work}/out"))
    week = F.to_date(F.date_trunc("week", "timestamp")).alias("week")
    arrived = _model_features(jobs.kept_messages(spark, f"{work}/out"), profile).select(week, *MODEL_FEATURES)
    arrived = saved(arrived, "arrived-payments")
    scores = baseline.wasserstein_from_baseline(spark, stored, arrived, MODEL_FEATURES, "week")
    # A feature without any value in a week still has its row.
    names = F.explode(F.array(*map(F.lit, MODEL_FEATURES))).alias("column_name")
    every = arrived.select("week").distinct().select("week", names)
    drifts = saved(
        every.join(scores, ["week", "column_name"], "left").select(
            "week",
            F.col("column_name").alias("feature"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "score",
            F.coalesce(F.col("score") >= threshold, F.lit(False)).alias("drifted"),
        ),
        "weekly-drift",
    )
    _log_weeks(drifts, work)
    return drifts


def _fixed_scorer(profile: DataFrame):
    return lambda rows: jobs.score_fixed(rows, profile)


def prediction_sink(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Publish keyed predictions per batch into ``published``; returns the record per key of the kept message."""
    work = work or new_work_dir(spark, "prediction-sink")
    writer = jobs.TransactionBatchWriter(f"{work}/out", scorer=_fixed_scorer(saved_profile(spark, base_dir, work)))
    run_topic(spark, base_dir, work, writer)
    jobs.publish_once(spark, f"{work}/out", f"{work}/published-checkpoint")
    return msg.prediction_records(jobs.final_predictions(spark, f"{work}/out"))


def stream_throughput(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Records per second of every scoring micro-batch, logged as run history rows."""
    work = work or new_work_dir(spark, "stream-throughput")
    writer = jobs.TransactionBatchWriter(f"{work}/out", scorer=_fixed_scorer(saved_profile(spark, base_dir, work)))
    run_topic(spark, base_dir, work, writer)
    return jobs.throughput(spark, f"{work}/out")


def stream_score_transactions(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Score the message stream with a saved fraud pipeline, trained when the stream first starts.

    A stream that goes on in the same ``work`` folder keeps its model.
    """
    from cardwatch.plans.models import run_fraud_training

    work = work or new_work_dir(spark, "score-stream")
    if not _written(spark, f"{work}/model"):
        run_fraud_training(spark, base_dir, f"{work}/training").write.parquet(f"{work}/model")
    run = spark.read.parquet(f"{work}/model").first()
    scorer = FraudScorer.load(spark, f"{work}/training/models/{run['run_id']}")
    writer = jobs.TransactionBatchWriter(f"{work}/out", scorer=scorer.transform)
    run_topic(spark, base_dir, work, writer)
    jobs.publish_once(spark, f"{work}/out", f"{work}/published-checkpoint")
    return jobs.final_predictions(spark, f"{work}/out")


def stream_batch_terminal_rates(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Score each micro-batch with terminal rates from that batch's own labels."""
    work = work or new_work_dir(spark, "batch-rates")
    writer = jobs.TransactionBatchWriter(f"{work}/out", batch_local_rates=True)
    run_topic(spark, base_dir, work, writer)
    return jobs.batch_scores(spark, f"{work}/out")


def stream_counters(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "counters")
    if not _written(spark, f"{work}/requests"):
        land_topic_files(
            read_table(spark, base_dir, "score_requests"),
            f"{work}/requests",
            MAX_RECORDS_PER_BATCH // FILES_PER_BATCH,
            order=("received_at", "request_id"),
        )
    source = read_topic_files(spark, f"{work}/requests", files_per_trigger=FILES_PER_BATCH, schema=REQUEST_SCHEMA)
    jobs.run_counter_stream(source, f"{work}/out", f"{work}/checkpoint")
    return jobs.final_counters(spark, f"{work}/out")


def publish_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete, de-duplicated transactions as keyed producer JSON records."""
    rows = dedupe_by_key(drop_incomplete(read_table(spark, base_dir, "card_tx")), "transaction_id", SCHEMA_ORDER)
    return msg.publish_records(rows)
