"""Point-in-time lookups, online views and the feature log."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import features as fs
from cardwatch.plans import features
from cardwatch.sources.snapshot import latest_version, snapshot_table
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (features.point_in_time_features, features.POINT_IN_TIME_FEATURES_SQL),
    (features.point_in_time_features_hourly, features.POINT_IN_TIME_FEATURES_HOURLY_SQL),
    (features.feature_service_retrieval, features.FEATURE_SERVICE_RETRIEVAL_SQL),
    (features.latest_features, features.LATEST_FEATURES_SQL),
    (features.materialize_online_features, features.MATERIALIZE_ONLINE_FEATURES_SQL),
    (features.lookup_entities, features.LOOKUP_ENTITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches(job(spark, folder), sql, folder, rel=1e-6, abs_tol=1e-6)


def test_ttl_edges(spark):
    # Feature rows and lookups made up for the test: exactly at t, exactly at t - ttl, just outside,
    # equal event times with different created times, a NULL feature in the newest row, an unknown customer.
    t = "2024-03-10 12:00:00"
    feats = spark.createDataFrame(
        [
            (1, "2024-03-10 12:00:00", "2024-03-10 12:00:00", 5, 1.0),
            (2, "2024-03-09 12:00:00", "2024-03-09 12:00:00", 6, 2.0),
            (3, "2024-03-09 11:59:59", "2024-03-09 12:00:00", 7, 3.0),
            (4, "2024-03-10 11:00:00", "2024-03-10 11:00:00", 1, 1.0),
            (4, "2024-03-10 11:00:00", "2024-03-10 11:30:00", 2, 2.0),
            (4, "2024-03-10 11:00:00", None, 9, 9.0),
            (5, "2024-03-10 10:00:00", "2024-03-10 10:00:00", 3, 3.0),
            (5, "2024-03-10 11:00:00", "2024-03-10 11:00:00", None, 4.0),
        ],
        "customer_id long, w string, c string, order_qty_cnt long, order_cost_with_tax_amt float",
    ).select(
        "customer_id",
        F.to_timestamp("w").alias("order_item_work_dt"),
        F.to_timestamp("c").alias("order_item_create_dt"),
        "order_qty_cnt",
        "order_cost_with_tax_amt",
    )
    spine = spark.createDataFrame(
        [(c, t, 0.2) for c in [1, 2, 3, 4, 5, 6]] + [(1, t, 0.2)], "customer_id long, t string, tax_value float"
    ).select("customer_id", F.to_timestamp("t").alias("event_timestamp"), "tax_value")
    out = fs.point_in_time_join(spine, feats, features.DAILY_VIEW, "customer_id", "event_timestamp").collect()
    got = sorted((r["customer_id"], r["order_qty_cnt"]) for r in out)
    assert got == [(1, 5), (1, 5), (2, 6), (3, None), (4, 2), (5, None), (6, None)]
    five = [r for r in out if r["customer_id"] == 5][0]
    assert five["feature_ts"] == dt.datetime(2024, 3, 10, 11, 0, 0) and five["order_cost_with_tax_amt"] == 4.0
    for r in out:
        if r["feature_ts"] is not None:
            assert r["event_timestamp"] - dt.timedelta(days=1) <= r["feature_ts"] <= r["event_timestamp"]


def test_materialize_rerun_is_idempotent(spark, sf001):
    from cardwatch.sources.tables import read_table

    orders = read_table(spark, sf001, "order_features")
    online = tempfile.mkdtemp(prefix="online-")
    v = 0
    for start, end in features.MATERIALIZE_WINDOWS:
        v = features.materialize_window(spark, orders, online, v, start, end)
    before = sorted(spark.read.parquet(f"{online}/v={v}").collect())
    start, end = features.MATERIALIZE_WINDOWS[0]
    v2 = features.materialize_window(spark, orders, online, v, start, end)
    assert sorted(spark.read.parquet(f"{online}/v={v2}").collect()) == before


def test_feature_log_appends(spark, sf001):
    log = tempfile.mkdtemp(prefix="flog-") + "/log"
    first = features.feature_service_retrieval(spark, sf001, log).count()
    second = features.feature_service_retrieval(spark, sf001, log).count()
    assert second == first == spark.read.parquet(f"{sf001}/entity_spine.parquet").count()
    assert spark.read.parquet(log).count() == 2 * first


def test_finer_buckets_give_the_same_lookup(spark, sf001):
    from cardwatch.sources.tables import read_table

    spine = read_table(spark, sf001, "entity_spine")
    orders = read_table(spark, sf001, "order_features")
    cols = ["customer_id", "event_timestamp", "tax_value", "feature_ts", "order_qty_cnt", "order_cost_with_tax_amt"]
    daily = fs.point_in_time_join(spine, orders, features.DAILY_VIEW, "customer_id", "event_timestamp").select(*cols)
    hourly_buckets = fs.point_in_time_join(
        spine, orders, features.DAILY_VIEW, "customer_id", "event_timestamp", bucket_seconds=3600 * 5
    ).select(*cols)
    assert daily.exceptAll(hourly_buckets).count() == 0 and hourly_buckets.exceptAll(daily).count() == 0


def test_online_features_go_on_from_the_stored_version(spark, sf001, tmp_path):
    online = str(tmp_path / "online")
    # A customer that only the store knows.
    known = features.materialize_online_features(spark, sf001, online)
    kept = known.limit(1).withColumn("customer_id", F.lit(-5).cast("long"))
    known.unionByName(kept).write.parquet(f"{online}/v={latest_version(spark, online) + 1}")
    again = features.materialize_online_features(spark, sf001, online)
    assert again.where("customer_id = -5").count() == 1 and again.count() == known.count() + 1


def test_snapshot_holds_the_source(spark, odd):
    source = spark.read.parquet(f"{odd}/order_features.parquet")
    copied = features.snapshot_feature_source(spark, odd).select(source.columns)
    assert copied.exceptAll(source).isEmpty() and source.exceptAll(copied).isEmpty()


def test_snapshot_drops_days_that_left_the_source(spark, tmp_path):
    rows = spark.sql("SELECT id, timestamp'2024-03-01 10:00:00' + make_dt_interval(cast(id AS int)) AS at FROM range(3)")
    snapshot_table(rows, str(tmp_path), "at")
    path = snapshot_table(rows.where("id < 2"), str(tmp_path), "at")
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [0, 1]
