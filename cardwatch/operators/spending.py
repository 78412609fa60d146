"""What a customer paid before: counts and means over trailing time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def trailing_means(
    rows: DataFrame,
    key: str,
    time: str,
    value: str,
    days: Sequence[int] = (1, 7, 30),
    bucket_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add ``cnt_<d>d`` and ``avg_<d>d`` of ``value`` over the same key's rows in ``[t - d days, t)``.

    Rows at the row's own instant don't count; the mean is NULL without
    earlier rows.  Time is cut into buckets that divide a day, and each bucket
    of a key is a group of its own, so a key that holds most of the rows is
    spread over as many tasks as it has buckets.  A window is made of three
    parts: the bucket's own earlier rows; whole buckets, from a summary with
    one row per key and bucket; and the rest of the bucket in which the window
    starts, whose rows are copied forward by the length of the window.  Only
    sums of the rows inside are formed, never differences of long totals.
    """
    if SECONDS_PER_DAY % bucket_seconds:
        raise ValueError(f"buckets of {bucket_seconds} s do not divide a day")
    micros, width = F.unix_micros(time), bucket_seconds * 1_000_000
    shifts = F.array(F.lit(0), *map(F.lit, days))
    copies = rows.select(
        F.col(key).alias("__key"),
        F.explode(shifts).alias("__shift"),
        (micros + F.col("__shift") * (SECONDS_PER_DAY * 1_000_000)).alias("__at"),
        F.col(value).alias("__value"),
        F.when(F.col("__shift") == 0, F.struct(*rows.columns)).alias("__row"),
    ).withColumn("__bucket", F.floor(F.col("__at") / width))

    group = Window.partitionBy("__key", "__bucket")
    earlier = group.orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    # From the latest row back: copies at or after this instant lie inside the window.
    later = group.orderBy(F.desc("__at")).rangeBetween(Window.unboundedPreceding, 0)
    part = lambda shift: F.when(F.col("__shift") == shift, F.col("__value"))
    sums = {"__n": F.count(part(0)).over(earlier), "__sum": F.sum(part(0)).over(earlier)}
    for d in days:
        sums |= {f"__n{d}": F.count(part(d)).over(later), f"__sum{d}": F.sum(part(d)).over(later)}
    placed = copies.withColumns(sums).where("__shift = 0")

    own = copies.where("__shift = 0").groupBy("__key", "__bucket").agg(
        F.count("__value").alias("__c"), F.sum("__value").alias("__s")
    )
    whole = {}
    for d in days:
        between = Window.partitionBy("__key").orderBy("__bucket").rangeBetween(1 - d * SECONDS_PER_DAY // bucket_seconds, -1)
        whole |= {f"__c{d}": F.sum("__c").over(between), f"__s{d}": F.sum("__s").over(between)}
    joined = placed.join(own.withColumns(whole).drop("__c", "__s"), ["__key", "__bucket"])

    zero = lambda name: F.coalesce(name, F.lit(0))
    measures = []
    for d in days:
        n = F.col("__n") + F.col(f"__n{d}") + zero(f"__c{d}")
        total = zero("__sum") + zero(f"__sum{d}") + zero(f"__s{d}")
        measures += [n.alias(f"cnt_{d}d"), F.try_divide(total, n).alias(f"avg_{d}d")]
    return joined.select("__row.*", *measures)
