"""Feature-store jobs over customer order features and the entity lookup spine."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as fs
from cardwatch.session import new_work_dir
from cardwatch.sources.snapshot import latest_version, snapshot_table
from cardwatch.sources.tables import read_table

ORDER_FEATURES = ["order_qty_cnt", "order_cost_with_tax_amt"]


def order_view(name: str, ttl_seconds: int) -> fs.FeatureView:
    return fs.FeatureView(
        name=name,
        key="customer_id",
        event_time="order_item_work_dt",
        created_time="order_item_create_dt",
        ttl_seconds=ttl_seconds,
        features=ORDER_FEATURES,
        tie_breakers=("order_qty_cnt", "order_cost_with_tax_amt"),
    )


# The daily and hourly views read the same rows and differ only in time-to-live.
DAILY_VIEW = order_view("customer_daily", 86400)
HOURLY_VIEW = order_view("customer_hourly", 3600)
# Cut-off that includes every row of the tables.
DEFAULT_CUTOFF = dt.datetime(2024, 6, 29, 0, 0, 0)
# Materialisation windows by event time, [start, end).
MATERIALIZE_WINDOWS = [
    (dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1)),
    (dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 29)),
]


def ts_lit(value: dt.datetime):
    """A timestamp literal read in the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "entity_spine"), read_table(spark, base_dir, "order_features")


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    spine, orders = _tables(spark, base_dir)
    out = fs.point_in_time_join(spine, orders, DAILY_VIEW, "customer_id", "event_timestamp")
    return out.select("customer_id", "event_timestamp", "tax_value", "feature_ts", *ORDER_FEATURES)


def point_in_time_features_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    spine, orders = _tables(spark, base_dir)
    out = fs.point_in_time_join(spine, orders, HOURLY_VIEW, "customer_id", "event_timestamp")
    return out.select("customer_id", "event_timestamp", "tax_value", "feature_ts", *ORDER_FEATURES)


def retrieve_daily_bundle(spine: DataFrame, orders: DataFrame) -> DataFrame:
    """The daily bundle: quantity from the daily view plus the request-time cost without tax."""
    joined = fs.point_in_time_join(spine, orders, DAILY_VIEW, "customer_id", "event_timestamp")
    return joined.select(
        "customer_id",
        "event_timestamp",
        "order_qty_cnt",
        fs.cost_without_tax(F.col("order_cost_with_tax_amt"), F.col("tax_value")).alias("order_cost_without_tax_amt"),
    )


def feature_service_retrieval(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Serve the daily bundle, append it to a feature log table and return what this call served."""
    spine, orders = _tables(spark, base_dir)
    served = retrieve_daily_bundle(spine, orders)
    log_dir = log_dir or new_work_dir(spark, "feature-log")
    call = uuid.uuid4().hex
    served.withColumns({"served_at": F.current_timestamp(), "call_id": F.lit(call)}).write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir).where(F.col("call_id") == call).drop("served_at", "call_id")


def latest_features(spark: SparkSession, base_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    orders = read_table(spark, base_dir, "order_features")
    out = fs.latest_per_entity(orders, DAILY_VIEW, ts_lit(cutoff))
    return out.select("customer_id", "order_item_work_dt", "order_item_create_dt", *ORDER_FEATURES)


def materialize_window(
    spark: SparkSession, orders: DataFrame, online_dir: str, version: int, start: dt.datetime, end: dt.datetime
) -> int:
    """Merge the newest rows of one event-time window into the online table; returns the new version.

    Each merge writes a new snapshot folder (``v=<n>``) and never rewrites the
    one it reads, so a failed run leaves the last good version in place.
    Rerunning a window changes nothing.
    """
    window_rows = orders.where(
        (F.col("order_item_work_dt") >= ts_lit(start)) & (F.col("order_item_work_dt") < ts_lit(end))
    )
    updates = fs.latest_per_entity(window_rows, DAILY_VIEW).select(
        "customer_id", "order_item_work_dt", "order_item_create_dt", *ORDER_FEATURES
    )
    current = spark.read.parquet(f"{online_dir}/v={version}") if version > 0 else None
    merged = fs.merge_latest(current, updates, DAILY_VIEW)
    merged.write.mode("overwrite").parquet(f"{online_dir}/v={version + 1}")
    return version + 1


def materialize_online_features(spark: SparkSession, base_dir: str, online_dir: str | None = None) -> DataFrame:
    """Merge the windows into the online table, going on from the newest version in ``online_dir``."""
    orders = read_table(spark, base_dir, "order_features")
    online_dir = online_dir or new_work_dir(spark, "online-features")
    version = latest_version(spark, online_dir)
    for start, end in MATERIALIZE_WINDOWS:
        version = materialize_window(spark, orders, online_dir, version, start, end)
    return spark.read.parquet(f"{online_dir}/v={version}")


def lookup_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    spine, orders = _tables(spark, base_dir)
    return fs.lookup_entities(orders, spine, "customer_id")


def snapshot_feature_source(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the order-feature source into a columnar snapshot partitioned by event date."""
    out_dir = out_dir or new_work_dir(spark, "order-features-snapshot")
    path = snapshot_table(read_table(spark, base_dir, "order_features"), out_dir, "order_item_work_dt")
    return spark.read.parquet(path).drop("event_date")


# --- DuckDB statements of the same results --------------------------------

_PIT = """WITH s AS (SELECT row_number() OVER () AS sid, * FROM entity_spine),
m AS (
  SELECT s.sid, f.order_item_work_dt AS feature_ts, f.order_qty_cnt, f.order_cost_with_tax_amt,
         row_number() OVER (PARTITION BY s.sid ORDER BY f.order_item_work_dt DESC,
                            f.order_item_create_dt DESC NULLS LAST, f.order_qty_cnt DESC NULLS LAST,
                            f.order_cost_with_tax_amt DESC NULLS LAST) AS rn
  FROM s JOIN order_features f ON f.customer_id = s.customer_id
   AND f.order_item_work_dt <= s.event_timestamp AND f.order_item_work_dt >= s.event_timestamp - INTERVAL {ttl}
)"""

POINT_IN_TIME_FEATURES_SQL = _PIT.format(ttl="1 DAY") + """
SELECT s.customer_id, s.event_timestamp, s.tax_value, m.feature_ts, m.order_qty_cnt, m.order_cost_with_tax_amt
FROM s LEFT JOIN m ON m.sid = s.sid AND m.rn = 1"""

POINT_IN_TIME_FEATURES_HOURLY_SQL = _PIT.format(ttl="1 HOUR") + """
SELECT s.customer_id, s.event_timestamp, s.tax_value, m.feature_ts, m.order_qty_cnt, m.order_cost_with_tax_amt
FROM s LEFT JOIN m ON m.sid = s.sid AND m.rn = 1"""

FEATURE_SERVICE_RETRIEVAL_SQL = _PIT.format(ttl="1 DAY") + """
SELECT s.customer_id, s.event_timestamp, m.order_qty_cnt,
       CAST(m.order_cost_with_tax_amt AS DOUBLE) * (1 - CAST(s.tax_value AS DOUBLE)) AS order_cost_without_tax_amt
FROM s LEFT JOIN m ON m.sid = s.sid AND m.rn = 1"""

_LATEST = """SELECT customer_id, order_item_work_dt, order_item_create_dt, order_qty_cnt, order_cost_with_tax_amt
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_item_work_dt DESC,
             order_item_create_dt DESC NULLS LAST, order_qty_cnt DESC NULLS LAST,
             order_cost_with_tax_amt DESC NULLS LAST) AS rn
      FROM order_features WHERE order_item_work_dt <= TIMESTAMPTZ '2024-06-29 00:00:00+00')
WHERE rn = 1"""

LATEST_FEATURES_SQL = _LATEST
MATERIALIZE_ONLINE_FEATURES_SQL = _LATEST

LOOKUP_ENTITIES_SQL = """SELECT * FROM order_features
WHERE customer_id IN (SELECT customer_id FROM entity_spine)"""
