"""Terminals where card data may have been stolen: their customers are defrauded elsewhere soon afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import saved

MICROS_PER_DAY = 86_400_000_000


def _two_terminals(frauds: DataFrame, time: str, latest: bool) -> DataFrame:
    """Per customer and day, the two terminals with the latest (or earliest) fraud, as ``one`` and ``two``.

    Two are enough: whichever terminal is left out, one of them remains.  The
    filter on the row number lets every task drop all but two rows per group
    before the shuffle.
    """
    order = F.desc(time) if latest else F.asc(time)
    group = Window.partitionBy("customer_id", "day").orderBy(order, "terminal_id")
    place = frauds.withColumn("place", F.row_number().over(group)).where("place <= 2")
    entry = F.struct("terminal_id", F.col(time).alias("at"))
    return place.groupBy("customer_id", "day").agg(
        F.max(F.when(F.col("place") == 1, entry)).alias("one"), F.max(F.when(F.col("place") == 2, entry)).alias("two")
    )


def exposures(tx: DataFrame, days: int = 30) -> DataFrame:
    """One row per customer and terminal with an honest payment, and whether fraud elsewhere followed (``victim``).

    Fraud follows when it is later than one of the payments and at most
    ``days`` times 24 hours after it, at another terminal.  Payments and
    frauds are first reduced to one row per customer, terminal and day.  All
    pairs from the next day to the day before the last lie inside the period
    whatever their time, so only the first and the last day compare times, and
    there the extreme times decide.  A busy customer is spread over their days.
    """
    if days < 1:
        raise ValueError("the period must last at least one day")
    micros = F.unix_micros("tx_datetime")
    seen = tx.select(
        "customer_id", "terminal_id", "tx_fraud", micros.alias("at"), F.floor(micros / MICROS_PER_DAY).alias("day")
    )
    daily = seen.where("tx_fraud IN (0, 1)").groupBy("customer_id", "terminal_id", "day", "tx_fraud")
    # Everything below starts from these rows, so the payments are read once.
    daily = saved(daily.agg(F.min("at").alias("first"), F.max("at").alias("last")), "daily-payments")
    paid, frauds = (daily.where(F.col("tx_fraud") == label).drop("tx_fraud") for label in (0, 1))

    same_day = _two_terminals(frauds, "last", latest=True).withColumnsRenamed({"one": "late_one", "two": "late_two"})
    last_day = _two_terminals(frauds, "first", latest=False).select(
        "customer_id", (F.col("day") - days).alias("day"), F.col("one").alias("early_one"), F.col("two").alias("early_two")
    )
    # The lowest and the highest terminal tell whether any terminal but a given one is among them.
    between = (
        frauds.groupBy("customer_id", "day")
        .agg(F.min("terminal_id").alias("low"), F.max("terminal_id").alias("high"))
        .select("customer_id", "low", "high", F.explode(F.sequence(F.col("day") - days + 1, F.col("day") - 1)).alias("day"))
        .groupBy("customer_id", "day")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        if days > 1
        else frauds.select("customer_id", "day", F.col("terminal_id").alias("low"), F.col("terminal_id").alias("high")).limit(0)
    )
    follows = same_day.join(last_day, ["customer_id", "day"], "full").join(between, ["customer_id", "day"], "full")

    own = F.col("terminal_id")
    later = lambda e: (F.col(f"{e}.terminal_id") != own) & (F.col(f"{e}.at") > F.col("first"))
    in_time = lambda e: (F.col(f"{e}.terminal_id") != own) & (F.col(f"{e}.at") <= F.col("last") + days * MICROS_PER_DAY)
    hits = [later("late_one"), later("late_two"), in_time("early_one"), in_time("early_two")]
    hits += [F.col("low") != own, F.col("high") != own]
    hit = F.greatest(*[F.coalesce(h, F.lit(False)) for h in hits])
    return (
        paid.join(follows, ["customer_id", "day"], "left")
        .groupBy("customer_id", "terminal_id")
        .agg(F.max(hit).alias("victim"))
    )


def compromise_points(tx: DataFrame, days: int = 30) -> DataFrame:
    """Per terminal: its customers, how many of them became victims, and how many to expect.

    A customer with frauds in many weeks is a victim of most terminals they
    use.  Each customer therefore adds their own share of such terminals to
    ``expected_victims``; terminals with clearly more victims than expected
    deserve a look.
    """
    pairs = saved(exposures(tx, days), "exposures")
    share = pairs.groupBy("customer_id").agg(F.avg(F.col("victim").cast("int")).alias("share"))
    return (
        pairs.join(share, "customer_id")
        .groupBy("terminal_id")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("victim").alias("victims"),
            F.sum("share").alias("expected_victims"),
        )
    )
