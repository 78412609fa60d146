"""Feature-store operations: point-in-time lookups, online (latest) views and derived features.

A feature view is a DataFrame with an entity key, an event time and a
created time that breaks ties.  Lookups never read a feature row from after
the lookup time nor older than the view's time-to-live.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureView:
    """Where a view's rows live and how to read them."""

    name: str
    key: str
    event_time: str
    created_time: str | None
    ttl_seconds: int
    features: Sequence[str]
    # Further columns that break ties after the created time (higher wins).
    tie_breakers: Sequence[str] = field(default_factory=tuple)


def _order_cols(view: FeatureView) -> list[str]:
    created = [view.created_time] if view.created_time else []
    return created + list(view.tie_breakers)


def point_in_time_join(
    spine: DataFrame,
    features: DataFrame,
    view: FeatureView,
    spine_key: str,
    spine_time: str,
    prefix: str = "",
    feature_time_alias: str = "feature_ts",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """As-of join: for each spine row, the newest feature row of its entity in ``[t - ttl, t]``.

    Ties at equal event time go to the later created time (NULL earliest),
    then the higher tie-breakers (NULL lowest).  The matched row's values are
    returned as they are, NULLs included; with no match they are all NULL.
    Spine rows are kept one for one, repeats included.

    Spine and feature rows are unioned and scanned by one window per entity
    and time bucket, so a busy entity is split over as many tasks as its data
    has buckets.  The newest feature row before each bucket is carried into
    it; it comes from a summary with one row per entity and bucket.
    """
    ttl = F.make_dt_interval(secs=F.lit(view.ttl_seconds))
    order_cols = _order_cols(view)
    feat_struct = F.struct(
        F.col(view.event_time).alias(feature_time_alias), *[F.col(c).alias(c) for c in view.features]
    )
    f_rows = features.select(
        F.col(view.key).alias("__key"),
        F.col(view.event_time).alias("__ts"),
        F.lit(0).alias("__side"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)],
        feat_struct.alias("__feat"),
    ).where(F.col("__key").isNotNull() & F.col("__ts").isNotNull())
    bucket = F.floor(F.unix_seconds("__ts") / bucket_seconds).alias("__bucket")

    spine_cols = spine.columns
    s_rows = spine.select(
        F.col(spine_key).alias("__key"),
        F.col(spine_time).alias("__ts"),
        F.lit(1).alias("__side"),
        F.struct(*[F.col(c) for c in spine_cols]).alias("__row"),
    )

    newest = F.max(F.struct("__ts", *[f"__o{i}" for i in range(len(order_cols))], "__side", "__feat")).alias("__newest")
    summary = f_rows.groupBy("__key", bucket).agg(newest)
    asked = s_rows.select("__key", bucket).distinct()
    before = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        summary.withColumn("__asked", F.lit(False))
        .unionByName(asked.withColumn("__asked", F.lit(True)), allowMissingColumns=True)
        .groupBy("__key", "__bucket")
        .agg(F.first("__newest", ignorenulls=True).alias("__newest"), F.bool_or("__asked").alias("__asked"))
        .withColumn("__newest", F.last("__newest", ignorenulls=True).over(before))
        .where(F.col("__asked") & F.col("__newest").isNotNull())
        .select("__key", "__bucket", "__newest.*")
    )

    rows = f_rows.unionByName(s_rows, allowMissingColumns=True).select("*", bucket)
    rows = rows.unionByName(carried, allowMissingColumns=True)
    w = (
        Window.partitionBy("__key", "__bucket")
        .orderBy("__ts", "__side", *[F.col(f"__o{i}").asc_nulls_first() for i in range(len(order_cols))])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = rows.withColumn("__m", F.last("__feat", ignorenulls=True).over(w)).where(F.col("__side") == 1)
    fresh = F.col(f"__m.{feature_time_alias}") >= F.col("__ts") - ttl
    return matched.select(
        *[F.col(f"__row.{c}").alias(c) for c in spine_cols],
        F.when(fresh, F.col(f"__m.{feature_time_alias}")).alias(feature_time_alias),
        *[F.when(fresh, F.col(f"__m.{c}")).alias(prefix + c) for c in view.features],
    )


def latest_per_entity(features: DataFrame, view: FeatureView, as_of: Column | None = None) -> DataFrame:
    """The newest row per entity at or before ``as_of`` (what an online store serves).

    A grouped ``max`` over a struct ordered by event time, created time (NULL
    earliest) and tie-breakers (NULL lowest): it combines map-side, so a busy
    entity never gathers in one task.  Exact copies collapse to one row.
    """
    rows = features if as_of is None else features.where(F.col(view.event_time) <= as_of)
    cols = [view.event_time, *_order_cols(view)]
    rest = [c for c in rows.columns if c not in cols and c != view.key]
    best = F.max(F.struct(*[F.col(c) for c in cols + rest])).alias("__b")
    return rows.groupBy(view.key).agg(best).select(view.key, *[F.col(f"__b.{c}").alias(c) for c in cols + rest])


def merge_latest(current: DataFrame | None, updates: DataFrame, view: FeatureView) -> DataFrame:
    """Merge newest rows into an online table: a stored row is replaced only by a later one (same order)."""
    combined = updates if current is None else current.unionByName(updates)
    return latest_per_entity(combined, view).select(*updates.columns)


def lookup_entities(features: DataFrame, spine: DataFrame, key: str) -> DataFrame:
    """Feature rows whose entity appears in the spine; a semi join, so spine repeats never multiply rows."""
    return features.join(spine.select(key), key, "left_semi")


def cost_without_tax(cost_with_tax: Column, tax: Column) -> Column:
    """Request-time derived feature: cost × (1 − tax), in double."""
    return cost_with_tax.cast("double") * (F.lit(1.0) - tax.cast("double"))
