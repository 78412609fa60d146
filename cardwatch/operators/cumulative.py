"""Running totals over an ordered column without funnelling a group into one task.

A window ordered over a whole column runs in a single task.  Instead the rows
are range-partitioned by group and value and saved with the number of their
partition.  Every range is summed on its own, the range totals are turned
into offsets on that small table, and each row adds its offset to the running
total inside its range.  The number of ranges follows the data, and a group as
large as the whole table is spread over all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import saved

_GROUP = "__rt_group"


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "cum_",
    with_next: bool = False,
) -> DataFrame:
    """Add ``cum_<c>`` and ``total_<c>`` to a table with one row per group and order value.

    ``cum_<c>`` is the sum of ``c`` over the group's rows with ``order_col``
    at or below this value (inclusive); ``total_<c>`` is the group's sum.
    With ``with_next``, ``next_<order_col>`` is the next larger value of the
    group (NULL for the largest), found the same way: inside the range, else
    the first value of the following non-empty range.  Aggregate first: the
    input must not repeat an order value within a group.
    """
    group_cols = list(group_cols)
    keyed = df if group_cols else df.withColumn(_GROUP, F.lit(0))
    keys = group_cols if group_cols else [_GROUP]
    ranged = keyed.repartitionByRange(*keys, order_col).withColumn("__rt_range", F.spark_partition_id())
    # Saved, the ranges stay as they are for every reader and every retried task.
    tagged = saved(ranged, "running-totals")

    # Per range: its sums and first value; then offsets and group totals over the ranges (a small table).
    range_totals = tagged.groupBy(*keys, "__rt_range").agg(
        *[F.sum(c).alias(f"__rt_r_{c}") for c in sum_cols],
        F.min(order_col).alias("__rt_start"),
    )
    ordered = Window.partitionBy(*keys).orderBy("__rt_range")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = range_totals.select(
        *keys,
        "__rt_range",
        *[F.coalesce(F.sum(f"__rt_r_{c}").over(before), F.lit(0)).alias(f"__rt_o_{c}") for c in sum_cols],
        *[F.sum(f"__rt_r_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
        F.lead("__rt_start").over(ordered).alias("__rt_next_start"),
    )
    in_range = Window.partitionBy(*keys, "__rt_range").orderBy(order_col)
    upto = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = []
    if with_next:
        extra = [F.coalesce(F.lead(order_col).over(in_range), F.col("__rt_next_start")).alias(f"next_{order_col}")]
    out = tagged.join(offsets, keys + ["__rt_range"], "inner").select(
        *[c for c in tagged.columns if c != "__rt_range"],
        *[(F.col(f"__rt_o_{c}") + F.sum(c).over(upto)).alias(f"{prefix}{c}") for c in sum_cols],
        *[f"total_{c}" for c in sum_cols],
        *extra,
    )
    return out.drop(_GROUP) if not group_cols else out
