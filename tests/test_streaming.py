"""Stream jobs: decoding and cleaning against a plain-Python reading of the rules, restarts and round trips."""

import datetime as dt
import json
import math
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import service, streams
from cardwatch.sources.tables import read_table
from cardwatch.sources.topics import land_topic_files, read_topic_files
from cardwatch.streaming import jobs

FIELDS = ["transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_time_seconds",
          "tx_time_days", "tx_fraud", "tx_fraud_scenario"]
INT_RE = re.compile(r"-?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")


def ref_decode(value):
    """Plain-Python reading of the decoding rules; returns (format, fields) or None."""
    if value is None or len(value) == 0:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.lstrip().startswith("{"):
        try:
            refuse = lambda c: (_ for _ in ()).throw(ValueError(c))
            obj = json.loads(text, parse_constant=refuse, parse_float=str, parse_int=str)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None

        def as_text(v):
            if v is None:
                return None
            if isinstance(v, str):
                return v
            return json.dumps(v)

        ident = obj.get("tranaction_id", obj.get("transaction_id"))
        if obj.get("tranaction_id") is None:
            ident = obj.get("transaction_id")
        vals = [as_text(ident)] + [as_text(obj.get(k)) for k in FIELDS[1:7]] + [None, None]
        return "json", vals
    if text.endswith("\r"):
        text = text[:-1]
    parts = text.split(",")
    vals = [(parts[i] if i < len(parts) and parts[i] != "" else None) for i in range(9)]
    return "csv", vals


def ref_clean(value):
    """(reason, typed row) for one record; reason None means kept."""
    d = ref_decode(value)
    if d is None:
        return "undecodable", None
    _, vals = d
    f = [None if v is None or v.strip() == "" else v.strip() for v in vals]
    if f[0] is None or not INT_RE.fullmatch(f[0]) or not -(2**63) <= int(f[0]) < 2**63:
        return "bad_id", None
    if f[1] is None:
        return "dropped", None
    ts = None
    if TS_RE.fullmatch(f[1]):
        try:
            ts = dt.datetime.strptime(f[1].replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    if ts is None:
        return "bad_time", None
    out = {"transaction_id": int(f[0]), "tx_datetime": ts}
    for i, name in enumerate(FIELDS[2:], start=2):
        v = f[i]
        if v is None:
            out[name] = None if name in ("tx_fraud", "tx_fraud_scenario") else (0.0 if name == "tx_amount" else 0)
            continue
        if name == "tx_amount":
            if not NUM_RE.fullmatch(v) or not math.isfinite(float(v)):
                return "bad_number", None
            out[name] = float(v)
        else:
            if not INT_RE.fullmatch(v) or not -(2**63) <= int(v) < 2**63:
                return "bad_number", None
            out[name] = int(v)
    if out["customer_id"] < 0:
        out["customer_id"] = -out["customer_id"]
    days = math.floor(out["tx_time_seconds"] / 86400)
    if out["tx_time_days"] != days:
        out["tx_time_days"] = days
    return None, out


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_table(spark, sf001, "tx_messages").collect()


def test_decode_matches_rules(spark, sf001, raw):
    got = {(r["partition"], r["offset"]): r for r in streams.decode_messages(spark, sf001).collect()}
    expected = {}
    for r in raw:
        d = ref_decode(r["value"])
        if d is not None:
            expected[(r["partition"], r["offset"])] = d
    assert set(got) == set(expected)
    for k, (fmt, vals) in expected.items():
        g = got[k]
        assert g["format"] == fmt
        for name, v in zip(FIELDS, vals):
            assert g[name] == v, (k, name, g[name], v)


def test_quarantine_matches_rules(spark, sf001, raw):
    got = {(r["partition"], r["offset"]): r["reason"] for r in streams.quarantine_bad_messages(spark, sf001).collect()}
    expected = {}
    for r in raw:
        reason, _ = ref_clean(r["value"])
        if reason not in (None, "dropped"):
            expected[(r["partition"], r["offset"])] = reason
    assert got == expected


def _expected_clean(raw):
    best = {}
    for r in raw:
        reason, row = ref_clean(r["value"])
        if reason is not None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        tid = row["transaction_id"]
        if tid not in best or key < best[tid][0]:
            best[tid] = (key, {**row, "partition": r["partition"], "offset": r["offset"]})
    return {k: v[1] for k, v in best.items()}


def _check_clean(rows, expected):
    got = {r["transaction_id"]: r.asDict() for r in rows}
    assert set(got) == set(expected)
    for tid, e in expected.items():
        for k, v in e.items():
            assert got[tid][k] == v, (tid, k, got[tid][k], v)


def test_clean_stream_matches_rules(spark, sf001, raw):
    out = streams.stream_clean_messages(spark, sf001, tempfile.mkdtemp(prefix="clean-"))
    _check_clean(out.collect(), _expected_clean(raw))


def test_clean_stream_resumes_without_loss_or_repeats(spark, sf001, raw):
    work = tempfile.mkdtemp(prefix="resume-")
    topic = read_table(spark, sf001, "tx_messages")
    # Small files so the stream takes several batches; the second half arrives after a stop.
    cut = topic.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    land_topic_files(topic.where(F.col("timestamp") <= cut), f"{work}/topic", max_records_per_file=700)
    writer = jobs.TransactionBatchWriter(f"{work}/out")
    jobs.run_transaction_stream(read_topic_files(spark, f"{work}/topic"), writer, f"{work}/checkpoint")
    first_batches = spark.read.parquet(f"{work}/out/throughput").count()
    land_topic_files(topic.where(F.col("timestamp") > cut), f"{work}/topic", max_records_per_file=700, mode="append")
    jobs.run_transaction_stream(read_topic_files(spark, f"{work}/topic"), writer, f"{work}/checkpoint")
    batches = spark.read.parquet(f"{work}/out/throughput")
    assert first_batches > 1 and batches.count() > first_batches
    assert batches.agg(F.sum("records")).first()[0] == len(raw)
    _check_clean(jobs.final_clean(spark, f"{work}/out").collect(), _expected_clean(raw))
    assert batches.where(F.col("records") > 700).count() == 0


def test_ingest_raw_exactly_once(spark, sf001, raw):
    work = tempfile.mkdtemp(prefix="ingest-")
    first = streams.stream_ingest_raw(spark, sf001, work).count()
    again = streams.stream_ingest_raw(spark, sf001, work)
    assert first == len(raw)
    assert again.count() == len(raw)
    assert again.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_prediction_sink_keys_and_values(spark, sf001):
    work = tempfile.mkdtemp(prefix="sink-")
    sink = streams.prediction_sink(spark, sf001, work).collect()
    keys = [bytes(r["key"]).decode() for r in sink]
    assert len(keys) == len(set(keys))
    scores = {r["transaction_id"]: r for r in streams.stream_score_fixed(spark, sf001, tempfile.mkdtemp()).collect()}
    assert len(sink) == len(scores)
    for r in sink:
        v = json.loads(bytes(r["value"]).decode())
        s = scores[v["transaction_id"]]
        assert str(v["transaction_id"]) == bytes(r["key"]).decode()
        assert v["prediction"] == s["prediction"] and v["probability"] == s["probability"]
    published = jobs.published(spark, f"{work}/out")
    assert published.count() == published.select("key").distinct().count() == len(sink)


def test_throughput_counts_every_record(spark, sf001, tmp_path):
    rows = streams.stream_throughput(spark, sf001, str(tmp_path)).collect()
    assert sum(r["records"] for r in rows) == read_table(spark, sf001, "tx_messages").count()
    assert all(r["value"] == pytest.approx(r["records"] / r["seconds"]) for r in rows)


def test_batch_rates_come_from_the_batch(spark, sf001, tmp_path):
    found = streams.stream_batch_terminal_rates(spark, sf001, str(tmp_path)).collect()
    seen, frauds, terminal = {}, {}, {}
    for r in spark.read.parquet(f"{tmp_path}/out/candidates").collect():
        key = terminal[r["batch_id"], r["transaction_id"]] = r["batch_id"], r["terminal_id"]
        seen[key] = seen.get(key, 0) + 1
        frauds[key] = frauds.get(key, 0) + (r["tx_fraud"] == 1)
    assert len(found) == len(terminal) > 0 and sum(frauds.values()) > 0
    for r in found:
        key = terminal[r["batch_id"], r["transaction_id"]]
        assert r["percent_fraud_on_terminal"] == pytest.approx(100 * frauds[key] / seen[key], abs=0.51)


def test_a_resumed_scoring_stream_keeps_its_model(spark, sf001, tmp_path):
    first = sorted(streams.stream_score_transactions(spark, sf001, str(tmp_path)).collect())
    again = sorted(streams.stream_score_transactions(spark, sf001, str(tmp_path)).collect())
    assert first and again == first
    assert len(list((tmp_path / "training" / "models").iterdir())) == 1


def test_counters_match_batch(spark, sf001):
    out = {r["replica"]: r for r in streams.stream_counters(spark, sf001, tempfile.mkdtemp(prefix="cnt-")).collect()}
    scored = service.score_requests_fixed(spark, sf001).join(
        service.score_requests(spark, sf001).select("request_id", "replica"), "request_id"
    ).where(F.col("error").isNull())
    totals = {
        r["replica"]: r
        for r in scored.groupBy("replica").agg(F.count("*").alias("n"), F.count_if(F.col("pred") == 0).alias("z")).collect()
    }
    alerts = service.alert_counter(spark, sf001)
    last = {
        r["replica"]: r["b"]["alert_count"]
        for r in alerts.groupBy("replica").agg(F.max(F.struct("received_at", "request_id", "alert_count")).alias("b")).collect()
    }
    assert set(out) == set(totals)
    for k, r in out.items():
        assert r["requests"] == totals[k]["n"] and r["zero_answered"] == totals[k]["z"]
        assert r["alert_count"] == last[k]


def test_counters_of_late_requests(spark):
    """One replica, batch by batch: no reset at first, then late requests, a repeated one and a late reset."""
    work = tempfile.mkdtemp(prefix="late-")
    body = '{"terminal_id": %d, "hour_tx_datetime": 1, "tx_amount": 2, "percent_fraud_on_terminal": 3}'
    schema = "request_id long, received_at timestamp, replica string, body string"

    def counters(*requests):
        rows = [(i, dt.datetime(2024, 3, 1, hour, minute), "r", body % terminal) for i, hour, minute, terminal in requests]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        source = spark.readStream.schema(schema).parquet(f"{work}/in")
        jobs.run_counter_stream(source, f"{work}/out", f"{work}/checkpoint")
        return tuple(jobs.final_counters(spark, f"{work}/out").first())

    assert counters((1, 5, 0, 1), (2, 6, 0, 1), (3, 7, 30, 1)) == ("r", 3, 3, 3)
    assert counters((4, 5, 30, 1), (2, 6, 0, 1)) == ("r", 4, 4, 4)
    assert counters((5, 6, 30, 13)) == ("r", 5, 5, 1)
    assert counters((6, 6, 45, 1), (7, 6, 15, 1)) == ("r", 7, 7, 2)


def test_a_message_sent_again_is_published_once(spark):
    out = tempfile.mkdtemp(prefix="again-")
    for batch, keys in enumerate([["1", "2"], ["2", "3"]]):
        rows = spark.createDataFrame([(k, "v") for k in keys], "key string, value string")
        rows.select(F.col("key").cast("binary"), F.col("value").cast("binary")).write.parquet(f"{out}/candidates/batch_id={batch}")
        jobs.publish_once(spark, out, f"{out}/checkpoint")
    assert sorted(bytes(r["key"]) for r in jobs.published(spark, out).collect()) == [b"1", b"2", b"3"]


def test_compaction_keeps_the_final_views(spark, sf001, raw):
    work = tempfile.mkdtemp(prefix="compact-")
    topic = read_table(spark, sf001, "tx_messages")
    cut = topic.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    land_topic_files(topic.where(F.col("timestamp") <= cut), f"{work}/topic", max_records_per_file=900)
    profile = streams.saved_profile(spark, sf001, work)
    writer = jobs.TransactionBatchWriter(f"{work}/out", scorer=lambda rows: jobs.score_fixed(rows, profile))
    jobs.run_transaction_stream(read_topic_files(spark, f"{work}/topic"), writer, f"{work}/checkpoint")
    jobs.compact_candidates(spark, f"{work}/out")
    land_topic_files(topic.where(F.col("timestamp") > cut), f"{work}/topic", max_records_per_file=900, mode="append")
    jobs.run_transaction_stream(read_topic_files(spark, f"{work}/topic"), writer, f"{work}/checkpoint")
    _check_clean(jobs.final_clean(spark, f"{work}/out").collect(), _expected_clean(raw))
    preds = jobs.final_predictions(spark, f"{work}/out")
    assert preds.count() == preds.select("transaction_id").distinct().count() == len(_expected_clean(raw))
    jobs.compact_candidates(spark, f"{work}/out")
    _check_clean(jobs.final_clean(spark, f"{work}/out").collect(), _expected_clean(raw))


def _valid_by_id(raw):
    """All valid records of each transaction id, in order of arrival."""
    by_id = {}
    for r in sorted(raw, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        reason, row = ref_clean(r["value"])
        if reason is None:
            by_id.setdefault(row["transaction_id"], []).append((r["timestamp"], r["partition"], r["offset"]))
    return by_id


def test_unique_stream_keeps_first_records_and_drops_near_repeats(spark, sf001, raw, tmp_path):
    found = streams.stream_dedupe_watermark(spark, sf001, str(tmp_path)).collect()
    got = {}
    for r in found:
        got.setdefault(r["transaction_id"], []).append((r["timestamp"], r["partition"], r["offset"]))
    expected = _valid_by_id(raw)
    assert set(got) == set(expected)
    for ident, places in got.items():
        places.sort()
        assert places[0] == expected[ident][0] and set(places) <= set(expected[ident])
        assert all((b[0] - a[0]).total_seconds() > 3600 for a, b in zip(places, places[1:]))
    clean = {r["transaction_id"]: r for r in streams.stream_clean_messages(spark, sf001).collect()}
    for r in found:
        own = clean[r["transaction_id"]]
        if (own["partition"], own["offset"]) == (r["partition"], r["offset"]):
            assert all(own[c] == r[c] for c in FIELDS)


def test_unique_stream_goes_on_after_a_stop(spark, tmp_path):
    from cardwatch.sources.topics import TOPIC_SCHEMA, land_in_time_order, read_topic_files
    from cardwatch.streaming import jobs

    # Made-up messages: ids repeat after one batch, after a stop, and after the bound.
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    ids = [1, 2, 1, 3, 2, 4, 1, 5, 4, 1]
    minutes = [0, 5, 10, 40, 50, 58, 59, 62, 100, 300]
    value = lambda i: f"{i},2024-02-01 00:00:00,1,2,3.5,60,0,0,0".encode()
    rows = [(None, value(i), "t", 0, n, start + dt.timedelta(minutes=m), 0) for n, (i, m) in enumerate(zip(ids, minutes))]
    table = spark.createDataFrame(rows, TOPIC_SCHEMA)
    for part in (table.where("offset < 4"), table.where("offset >= 4")):
        land_in_time_order(part, str(tmp_path / "topic"), max_records_per_file=2)
        jobs.run_unique_stream(read_topic_files(spark, str(tmp_path / "topic")), str(tmp_path / "rows"), str(tmp_path / "c"))
    kept = sorted(r["offset"] for r in jobs.unique_rows(spark, str(tmp_path / "rows")).collect())
    assert kept == [0, 1, 3, 5, 7, 9]


def test_parts_of_a_topic_run_side_by_side_and_resume(spark, tmp_path):
    from cardwatch.sources.topics import TOPIC_SCHEMA, land_topic_parts

    # Made-up messages: every id comes twice, half a day apart and so in different batches.
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    value = lambda i: f"{i},2024-02-01 00:00:00,1,2,3.5,60,0,0,0".encode()
    rows = [(None, value(n % 20), "t", 0, n, start + dt.timedelta(minutes=36 * n), 0) for n in range(40)]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    land_topic_parts(spark.createDataFrame(rows, TOPIC_SCHEMA), topic, parts=3, files_per_batch=1, max_records_per_file=4)
    writer = jobs.TransactionBatchWriter(out)
    for parts in (1, 3, 3):  # two parts join later; nothing is new in the end
        sources = [read_topic_files(spark, f"{topic}/part={part}") for part in range(parts)]
        jobs.run_transaction_streams(sources, writer, str(tmp_path / "checkpoint"))
        jobs.compact_candidates(spark, out)
    assert sorted(r["offset"] for r in jobs.final_clean(spark, out).collect()) == list(range(20))
    batches = spark.read.parquet(f"{out}/throughput").collect()
    assert sum(r["records"] for r in batches) == 40 and max(r["records"] for r in batches) <= 4
    assert {r["batch_id"] % jobs.PARALLEL_STREAMS for r in batches} == {0, 1, 2}


def test_messages_of_a_transaction_land_in_one_part(spark, tmp_path, monkeypatch):
    from cardwatch.sources.topics import TOPIC_SCHEMA

    # Made-up messages: every id comes twice, once with a blank before it.
    monkeypatch.setattr(streams, "MAX_RECORDS_PER_BATCH", 10)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    value = lambda n: f"{' ' * (n // 20)}{n % 20},2024-02-01 00:00:00,1,2,3.5,60,0,0,0".encode()
    rows = [(None, value(n), "t", 0, n, start + dt.timedelta(minutes=n), 0) for n in range(40)]
    streams.land_by_transaction(spark.createDataFrame(rows, TOPIC_SCHEMA), str(tmp_path))
    parts = {r["offset"]: r["part"] for r in spark.read.parquet(str(tmp_path)).collect()}
    assert len(parts) == 40 and len(set(parts.values())) > 1
    assert all(parts[n] == parts[n + 20] for n in range(20))


def test_counters_read_the_days_of_a_batch_only(spark, tmp_path):
    schema = "request_id long, received_at timestamp, replica string, body string"
    body = '{"terminal_id": 1, "hour_tx_datetime": 1, "tx_amount": 2, "percent_fraud_on_terminal": 3}'
    rows = [(1, dt.datetime(2024, 3, 1, 5), "r", body)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in"))
    # A file of another day, damaged for this test.
    other = tmp_path / "out" / "answered" / "day=1" / "batch_id=0"
    other.mkdir(parents=True)
    (other / "part-0.parquet").write_bytes(b"not a table")
    source = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    jobs.run_counter_stream(source, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert tuple(jobs.final_counters(spark, str(tmp_path / "out")).first()) == ("r", 1, 1, 1)


def test_a_topic_without_messages_gives_empty_tables(spark, sf001, tmp_path):
    read_table(spark, sf001, "tx_messages").limit(0).write.parquet(str(tmp_path / "tx_messages.parquet"))
    assert streams.stream_clean_messages(spark, str(tmp_path)).isEmpty()
    assert streams.stream_dedupe_watermark(spark, str(tmp_path)).isEmpty()


def test_decoding_has_no_method_too_long_to_compile(spark, sf001, capsys):
    """The JVM leaves generated methods of more than 8,000 bytes to its interpreter, which is several times slower."""
    import re

    jobs.typed_records(read_table(spark, sf001, "tx_messages")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
