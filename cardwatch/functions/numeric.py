"""Numeric column expressions shared by the fraud jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to two decimals, from the exact ratio.

    Integer arithmetic avoids the binary rounding of a double ratio:
    ``(20000 * part + whole) div (2 * whole)`` is the ratio in hundredths of a
    percent, rounded half up.  NULL when ``whole`` is 0 or either side is NULL.
    """
    numerator = F.lit(20000) * part + whole
    denominator = F.lit(2) * whole
    # An exact multiple of the denominator divides exactly in decimal arithmetic, at any count.
    multiple = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)")
    hundredths = F.when(denominator != 0, (multiple / denominator.cast("decimal(38,0)")).cast("bigint"))
    return hundredths / F.lit(100.0)


def hash_uniform(seed: str | int, key: Column) -> Column:
    """A repeatable uniform number in [0, 1) from the MD5 of ``"seed:key"``.

    The first eight hex digits, read as an unsigned 32-bit integer, over 2^32.
    The value depends only on the seed and the key, never on order or
    partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


# The fixed scoring formula: intercept and weights on amount, terminal fraud
# percentage and hour of day.
FIXED_INTERCEPT = -5.0
FIXED_WEIGHT_AMOUNT = 0.015
FIXED_WEIGHT_PERCENT = 0.1
FIXED_WEIGHT_HOUR = 0.01


def fixed_margin(amount: Column, percent: Column, hour: Column) -> Column:
    """Linear score of the fixed logistic formula."""
    return (
        F.lit(FIXED_INTERCEPT)
        + F.lit(FIXED_WEIGHT_AMOUNT) * amount
        + F.lit(FIXED_WEIGHT_PERCENT) * percent
        + F.lit(FIXED_WEIGHT_HOUR) * hour
    )


def poisson_cdf_thresholds(mean: float, tolerance: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until they reach 1 in double."""
    out = []
    term = math.exp(-mean)
    total = term
    k = 0
    while 1.0 - total > tolerance and k < 200:
        out.append(total)
        k += 1
        term *= mean / k
        total += term
    out.append(total)
    return out


def poisson_from_uniform(u: Column, mean: float) -> Column:
    """Invert the Poisson CDF: the number of cumulative thresholds at or below ``u``."""
    thresholds = poisson_cdf_thresholds(mean)
    count = F.lit(0)
    for t in thresholds:
        count = count + F.when(u >= F.lit(t), 1).otherwise(0)
    return count
