"""Sampling laws: bootstrap sizes and duplicates, replicate independence, balance edge cases."""

import math

from pyspark.sql import functions as F
from cardwatch.plans import fraud


def test_bootstrap_sample_laws(spark, sf001):
    n = fraud.base_rows(spark, sf001).count()
    sample = fraud.bootstrap_sample(spark, sf001)
    per = {r["replicate"]: r for r in sample.groupBy("replicate").agg(
        F.sum("weight").alias("w"), F.count_if(F.col("weight") >= 2).alias("dup")).collect()}
    assert sorted(per) == [0, 1, 2, 3, 4]
    for r in per.values():
        assert abs(r["w"] - 0.2 * n) <= 5 * math.sqrt(0.2 * n)
        assert abs(r["dup"] / n - 0.0175) <= 5 * math.sqrt(0.0175 / n)
    assert sample.where(F.col("weight") < 1).count() == 0
    sets = [frozenset((row["transaction_id"], row["weight"]) for row in sample.where(F.col("replicate") == k).collect())
            for k in range(5)]
    assert len(set(sets)) == 5
    again = fraud.bootstrap_sample(spark, sf001)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_split_parts_cover_and_do_not_overlap(spark, sf001):
    base = fraud.base_rows(spark, sf001)
    parts = fraud.train_test_split(spark, sf001)
    assert parts.count() == base.count()
    assert parts.select("transaction_id").distinct().count() == parts.count()
    share = parts.where(F.col("part") == "train").count() / parts.count()
    assert 0.75 < share < 0.85
