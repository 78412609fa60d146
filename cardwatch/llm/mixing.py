"""Mixing sources to target weights, with a limit on how often a source may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import saved

_BUCKETS = 1 << 16


def word_count(text: Column) -> Column:
    """Runs without white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def seeded_order(seed: int) -> Column:
    """A fixed random order of documents, from 0 up."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def fill_targets(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    The targets share ``share`` times all sizes by weight.  No target exceeds
    ``epochs`` times its source's size; what a source can't take goes to the
    others by weight, until none is above.  Sources fill up in the order of
    limit over weight, so running sums over that order (one row per source)
    give the level at which the others stand.
    """
    limit = F.col("source_size") * F.lit(float(epochs))
    filled = F.col("limit") / F.col("weight")
    everything, order = Window.partitionBy(), Window.orderBy("full_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda total, column: total - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    levels = (
        sources.withColumn("limit", limit)
        .withColumn("full_at", filled)
        .withColumn("level", rest(share * F.sum("source_size").over(everything), "limit")
                    / rest(F.sum("weight").over(everything), "weight"))
    )
    common = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source", "level"))).over(everything)
    target = F.least("limit", F.coalesce(common["level"] * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).drop("limit", "full_at", "level")


def plan_mix(sized: DataFrame, weights: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each source is taken, from ``sized(doc_id, source, size)`` and ``weights(source, weight)``.

    One row per source: ``source_size``, ``target``, ``whole`` (times that
    every document is taken) and ``last`` (documents up to this place of the
    seeded order are taken once more).  The place is where their sizes reach
    what is left of the target, to half a document: sizes are summed in
    ranges of the order, and only the range that holds the place is sorted.
    A null source is a source; rows with the same ``doc_id`` share a place.
    Sources without a weight are not taken.  The plan is saved, so its size is
    known when it is joined: a small one is sent to the documents, which then
    stay where they are.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = totals["source"].eqNullSafe(weights["source"])
    known = totals.join(weights.where("weight > 0"), same).select(totals["*"], F.col("weight").cast("double"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = fill_targets(known, share, epochs).withColumn("whole", F.floor(rate + 1e-12))
    plan = plan.withColumn("extra", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))

    placed = sized.withColumn("place", seeded_order(seed)).withColumn("bucket", F.shiftright("place", 47))
    by_source = Window.partitionBy("source")
    buckets = placed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    upto = by_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("upto", F.sum("size").over(upto))
    crossing = (
        buckets.alias("b").join(plan.alias("p"), F.expr("b.source <=> p.source"))
        .where("b.upto >= p.extra and b.upto - b.size < p.extra")
        .select("b.source", "b.bucket", (F.col("extra") - F.col("upto") + F.col("b.size")).alias("needed"))
    )
    at = by_source.orderBy("place")
    inside = (
        placed.alias("d").join(crossing.alias("c"), F.expr("d.source <=> c.source and d.bucket = c.bucket"))
        .select("d.source", "d.bucket", "d.size", "d.place", "needed")
        .withColumn("reached", F.sum("size").over(at) - F.col("size") / 2)
    )
    cut = inside.groupBy("source", "bucket").agg(
        F.max(F.when(F.col("reached") <= F.col("needed"), F.col("place"))).alias("place")
    )
    last = F.coalesce("place", F.shiftleft("bucket", 47) - 1, F.lit(-1)).alias("last")
    whole_plan = plan.alias("p").join(cut.alias("c"), F.expr("p.source <=> c.source"), "left")
    return saved(whole_plan.select("p.source", "source_size", "target", "whole", last), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the document."""
    ours = plan.withColumnRenamed("source", "plan_source")
    extra = F.when(seeded_order(seed) <= F.col("last"), 1).otherwise(0)
    taken = F.coalesce(F.col("whole") + extra, F.lit(0))
    joined = docs.join(ours, docs["source"].eqNullSafe(ours["plan_source"]), "left")
    return joined.withColumn("copies", taken).drop("plan_source", "whole", "last")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = plan_mix(sized, weights, share, epochs, seed)
    repeated = with_copies(docs.select(F.struct("*").alias("row"), "doc_id", "source"), plan, seed)
    return repeated.select("row", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).select("row.*")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights dealt in turn to the sources, ordered by code point with null last: ``source``, ``weight``."""
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.lit(list(cycle)), (place % len(cycle) + 1).cast("int")).alias("weight"))
