"""Properties that must hold for any data and any partitioning."""

import itertools

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import running_totals

VALUES = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5), st.integers(0, 3)), min_size=1, max_size=40
)


@pytest.fixture
def many_ranges(spark):
    """Keep small ranges apart, as large data would be."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", before)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=VALUES, ranges=st.sampled_from(["1", "2", "3", "16"]))
def test_running_totals_match_a_plain_cumulative_sum(spark, many_ranges, rows, ranges):
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    df = spark.createDataFrame(rows, "g string, v long, w long").groupBy("g", "v").agg(F.sum("w").alias("w"))
    out = {(r["g"], r["v"]): (r["cum_w"], r["next_v"]) for r in running_totals(df, "v", ["w"], ["g"], with_next=True).collect()}
    expected = {}
    for g, grp in itertools.groupby(sorted({(g, v) for g, v, _ in rows}), key=lambda x: x[0]):
        vals = [v for _, v in grp]
        total = 0
        for i, v in enumerate(vals):
            total += sum(w for gg, vv, w in rows if gg == g and vv == v)
            expected[(g, v)] = (total, vals[i + 1] if i + 1 < len(vals) else None)
    assert out == expected


def test_running_totals_of_many_groups_and_of_one_large_group(spark, many_ranges):
    many = spark.range(24_000).select((F.col("id") % 12_000).alias("g"), F.floor(F.col("id") / 12_000).alias("v"))
    out = running_totals(many.withColumn("w", F.col("g") + 1), "v", ["w"], ["g"])
    assert out.where(F.col("cum_w") != (F.col("v") + 1) * (F.col("g") + 1)).isEmpty() and out.count() == 24_000
    one = running_totals(spark.range(1, 20_001).withColumn("w", F.lit(2)), "id", ["w"])
    assert one.where("cum_w != 2 * id or total_w != 40000").isEmpty() and one.count() == 20_000
