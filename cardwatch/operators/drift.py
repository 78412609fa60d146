"""Data drift between a baseline period and later batches.

Every test starts from one shared table of value counts:
``(batch, column_name, value, n_ref, n_cur)``, built by unpivoting the
monitored columns and counting.  Its size follows the number of distinct
values, not rows.  Statistics that need empirical distribution functions
use running totals computed range by range, so even a column with one
value per row is never sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.stats import (
    anderson_p_udf,
    anderson_t_udf,
    chi2_p_udf,
    kolmogorov_p,
    nan_to_null,
    normal_p_udf,
)
from cardwatch.operators.cumulative import running_totals

KEYS = ["batch", "column_name"]


def value_counts(
    rows: DataFrame, columns: Sequence[str], reference: str, batches: Sequence[str], period_col: str = "period"
) -> DataFrame:
    """Counts of every value of every column, baseline beside each batch; NULLs are left out per column."""
    long = rows.where(F.col(period_col).isin([reference, *batches])).select(
        period_col,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv"),
    ).select(period_col, "kv.column_name", "kv.value").where(F.col("value").isNotNull())
    counted = long.groupBy(period_col, "column_name", "value").agg(F.count("*").alias("n"))
    # Baseline counts are repeated once per batch; batch counts stay with their batch.
    is_ref = F.col(period_col) == reference
    tagged = counted.withColumn(
        "batch",
        F.explode(F.when(is_ref, F.array(*[F.lit(b) for b in batches])).otherwise(F.array(F.col(period_col)))),
    )
    return tagged.groupBy("batch", "column_name", "value").agg(
        F.sum(F.when(is_ref, F.col("n")).otherwise(0)).alias("n_ref"),
        F.sum(F.when(~is_ref, F.col("n")).otherwise(0)).alias("n_cur"),
    )


def _all_pairs(counts: DataFrame, batches: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every (batch, column) pair, so that a column with no values still gets a row."""
    spark = counts.sparkSession
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(b) for b in batches])).alias("batch"),
    ).select("batch", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def ks_test(counts: DataFrame, batches: Sequence[str], columns: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov: D = max |F_batch - F_base|, asymptotic p-value, drift at p < alpha."""
    sub = counts.where(F.col("column_name").isin(list(columns)))
    cum = running_totals(sub, "value", ["n_ref", "n_cur"], KEYS).withColumnsRenamed(
        {"total_n_ref": "m", "total_n_cur": "n"}
    )
    gaps = cum.groupBy(*KEYS, "n", "m").agg(
        F.max(F.abs(F.try_divide("cum_n_cur", "n") - F.try_divide("cum_n_ref", "m"))).alias("d")
    )
    out = _all_pairs(counts, batches, columns).join(gaps, KEYS, "left")
    ok = (F.col("n") > 0) & (F.col("m") > 0)
    lam = F.col("d") * F.sqrt(F.try_divide(F.col("n") * F.col("m"), F.col("n") + F.col("m")))
    p = F.when(ok, kolmogorov_p(lam.cast("double")))
    return out.select(
        *KEYS,
        F.when(ok, F.col("d")).alias("statistic"),
        p.alias("p_value"),
        F.coalesce(p < alpha, F.lit(False)).alias("drifted"),
    )


def categorical_test(
    counts: DataFrame, batches: Sequence[str], columns: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Two-proportion z-test for two values, chi-square goodness of fit otherwise; drift at p < alpha."""
    sub = counts.where(F.col("column_name").isin(list(columns)))
    per = sub.groupBy(*KEYS).agg(
        F.count("*").alias("k"),
        F.sum("n_ref").alias("m"),
        F.sum("n_cur").alias("n"),
        F.max("value").alias("high"),
    )
    j = sub.join(per, KEYS)
    expected = F.try_divide("n_ref", "m") * F.col("n")
    terms = j.groupBy(*KEYS, "k", "m", "n").agg(
        F.sum(F.try_divide((F.col("n_cur") - expected) ** 2, expected)).alias("chi2"),
        F.max(F.when((expected == 0) & (F.col("n_cur") > 0), 1).otherwise(0)).alias("impossible"),
        F.sum(F.when(F.col("value") == F.col("high"), F.col("n_cur")).otherwise(0)).alias("cur_high"),
        F.sum(F.when(F.col("value") == F.col("high"), F.col("n_ref")).otherwise(0)).alias("ref_high"),
    )
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    p1, p2 = F.try_divide("cur_high", n), F.try_divide("ref_high", m)
    pooled = F.try_divide(F.col("cur_high") + F.col("ref_high"), n + m)
    z = F.try_divide(p1 - p2, F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), m))))
    two = F.col("k") == 2
    ok = (F.col("n") > 0) & (F.col("m") > 0)
    statistic = F.when(F.col("k") == 1, F.lit(0.0)).when(two, z).otherwise(F.col("chi2"))
    p = (
        F.when(~ok, F.lit(None).cast("double"))
        .when(F.col("k") == 1, F.lit(1.0))
        .when(two, nan_to_null(normal_p_udf(z)))
        .when(F.col("impossible") == 1, F.lit(0.0))
        .otherwise(nan_to_null(chi2_p_udf(F.col("chi2"), (F.col("k") - 1).cast("double"))))
    )
    out = _all_pairs(counts, batches, columns).join(terms, KEYS, "left")
    return out.select(
        *KEYS,
        F.when(two, F.lit("z_test")).otherwise(F.lit("chi_square")).alias("test"),
        F.when(ok, statistic).alias("statistic"),
        p.alias("p_value"),
        F.coalesce(p < alpha, F.lit(False)).alias("drifted"),
    )


def wasserstein_normed(counts: DataFrame, batches: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """1-Wasserstein distance between the empirical distributions over the baseline's population deviation."""
    sub = counts.where(F.col("column_name").isin(list(columns)))
    moments = sub.withColumns(
        {"s1": F.col("n_ref") * F.col("value"), "s2": F.col("n_ref") * F.col("value") * F.col("value")}
    )
    cum = running_totals(moments, "value", ["n_ref", "n_cur", "s1", "s2"], KEYS, with_next=True)
    step = F.abs(F.try_divide("cum_n_cur", "total_n_cur") - F.try_divide("cum_n_ref", "total_n_ref")) * (
        F.col("next_value") - F.col("value")
    )
    totals = cum.groupBy(*KEYS).agg(
        F.first("total_n_ref").alias("m"),
        F.first("total_n_cur").alias("n"),
        F.first("total_s1").alias("s1"),
        F.first("total_s2").alias("s2"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("w"),
    )
    var_pop = F.try_divide("s2", "m") - F.try_divide("s1", "m") ** 2
    std = F.sqrt(F.greatest(var_pop, F.lit(0.0)))
    ok = (F.col("n") > 0) & (F.col("m") > 0)
    # A deviation that is zero up to rounding means a constant baseline.
    scale = F.greatest(F.abs(F.try_divide("s1", "m")), F.lit(1.0))
    score = F.when(ok & (std > scale * F.lit(1e-12)), F.try_divide("w", std))
    out = _all_pairs(counts, batches, columns).join(totals, KEYS, "left")
    return out.select(*KEYS, F.lit("wasserstein").alias("method"), score.alias("score"))


def jensen_shannon(counts: DataFrame, batches: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Jensen-Shannon distance (natural log) between the value shares of batch and baseline."""
    sub = counts.where(F.col("column_name").isin(list(columns)))
    per = sub.groupBy(*KEYS).agg(F.sum("n_ref").alias("m"), F.sum("n_cur").alias("n"))
    j = sub.join(per, KEYS)
    p, q = F.try_divide("n_cur", "n"), F.try_divide("n_ref", "m")
    mid = (p + q) / 2

    def kl_term(x):
        return F.when(x > 0, x * F.log(x / mid)).otherwise(F.lit(0.0))

    div = j.groupBy(*KEYS, "n", "m").agg((F.sum(kl_term(p)) / 2 + F.sum(kl_term(q)) / 2).alias("js"))
    ok = (F.col("n") > 0) & (F.col("m") > 0)
    out = _all_pairs(counts, batches, columns).join(div, KEYS, "left")
    return out.select(
        *KEYS, F.lit("jensenshannon").alias("method"), F.when(ok, F.sqrt(F.greatest(F.col("js"), F.lit(0.0)))).alias("score")
    )


def distance_drift(
    counts: DataFrame,
    batches: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    threshold: float = 0.1,
) -> DataFrame:
    parts = []
    if numeric:
        parts.append(wasserstein_normed(counts, batches, numeric))
    if categorical:
        parts.append(jensen_shannon(counts, batches, categorical))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("drifted", F.coalesce(F.col("score") >= threshold, F.lit(False)))


def anderson_darling(
    counts: DataFrame, batches: Sequence[str], columns: Sequence[str], threshold: float = 0.05
) -> DataFrame:
    """k-sample Anderson-Darling (k = 2, midrank form of Scholz and Stephens, 1987), standardised.

    The A² sum runs over the shared value counts with running totals; the
    variance and p-value need only N and the two sample sizes.  The p-value
    is interpolated from the published critical values and clipped to
    [0.001, 0.25].  Drift when p < ``threshold``; a pooled-constant or empty
    column gives NULL and no drift.
    """
    sub = counts.where(F.col("column_name").isin(list(columns))).withColumns(
        {"l": F.col("n_ref") + F.col("n_cur"), "one": F.lit(1)}
    )
    j = running_totals(sub, "value", ["n_ref", "n_cur", "l", "one"], KEYS).withColumnsRenamed(
        {"total_n_ref": "n1", "total_n_cur": "n2", "total_one": "distinct_values"}
    )
    big_n = (F.col("n1") + F.col("n2")).cast("double")
    b = F.col("cum_l") - F.col("l") / 2.0
    denom = b * (big_n - b) - big_n * F.col("l") / 4.0

    def term(cum_i, count_i, size_i):
        m_i = F.col(cum_i) - F.col(count_i) / 2.0
        return F.try_divide(F.col("l") * (big_n * m_i - F.col(size_i) * b) ** 2, denom * F.col(size_i))

    sums = j.groupBy(*KEYS, "n1", "n2", "distinct_values").agg(
        F.sum(term("cum_n_ref", "n_ref", "n1") + term("cum_n_cur", "n_cur", "n2")).alias("inner")
    )
    n_all = (F.col("n1") + F.col("n2")).cast("double")
    a2 = F.try_divide(n_all - 1, n_all * n_all) * F.col("inner")
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("distinct_values") >= 2)
    # The function runs on every row, also where its result is not used.
    args = [F.when(ok, x) for x in (a2, n_all, F.col("n1").cast("double"), F.col("n2").cast("double"))]
    stat = F.when(ok, nan_to_null(anderson_t_udf(*args)))
    p = F.when(ok, nan_to_null(anderson_p_udf(*args)))
    out = _all_pairs(counts, batches, columns).join(sums, KEYS, "left")
    return out.select(
        *KEYS, stat.alias("statistic"), p.alias("p_value"), F.coalesce(p < threshold, F.lit(False)).alias("drifted")
    )


def dataset_drift(
    counts: DataFrame,
    batches: Sequence[str],
    columns: Sequence[str],
    reference_rows: int,
    share_threshold: float = 0.5,
) -> DataFrame:
    """Share of drifted columns per batch under the default per-column test choice.

    Above 1,000 baseline rows: normed Wasserstein, or Jensen-Shannon for
    columns with at most five distinct baseline values (drift at 0.1 or
    more).  Otherwise: Kolmogorov-Smirnov for columns with more than five
    distinct baseline values and the categorical test for the rest (drift at
    p < 0.05).  The choice needs one small number per column, which is read
    first, so each column runs only its own test.
    """
    columns = list(columns)
    distinct_ref = (
        counts.where(F.col("n_ref") > 0)
        .groupBy("column_name", "value")
        .agg(F.lit(1).alias("x"))
        .groupBy("column_name")
        .agg(F.count("*").alias("ref_values"))
    )
    values = {r["column_name"]: r["ref_values"] for r in distinct_ref.collect()}
    few = [c for c in columns if values.get(c, 0) <= 5]
    many = [c for c in columns if values.get(c, 0) > 5]
    parts = []
    if reference_rows > 1000:
        if many:
            parts.append(wasserstein_normed(counts, batches, many).select(*KEYS, (F.col("score") >= 0.1).alias("drifted")))
        if few:
            parts.append(jensen_shannon(counts, batches, few).select(*KEYS, (F.col("score") >= 0.1).alias("drifted")))
    else:
        if many:
            parts.append(ks_test(counts, batches, many).select(*KEYS, "drifted"))
        if few:
            parts.append(categorical_test(counts, batches, few).select(*KEYS, "drifted"))
    tested = parts[0]
    for p in parts[1:]:
        tested = tested.unionByName(p)
    per_col = _all_pairs(counts, batches, columns).join(tested, KEYS, "left").withColumn(
        "drifted", F.coalesce(F.col("drifted"), F.lit(False))
    )
    return per_col.groupBy("batch").agg(
        F.count("*").alias("n_columns"), F.count_if("drifted").alias("n_drifted")
    ).select(
        "batch",
        "n_columns",
        "n_drifted",
        (F.col("n_drifted") / F.col("n_columns")).alias("drift_share"),
        (F.col("n_drifted") / F.col("n_columns") >= share_threshold).alias("dataset_drift"),
    )


@dataclass(frozen=True)
class CustomDriftTest:
    """A named drift test plugged in by the caller.

    ``score`` maps the shared value counts of the allowed columns to
    ``(batch, column_name, score)``; ``drifted_when`` decides drift from the
    score and the threshold.
    """

    name: str
    score: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]
    allowed_types: Sequence[str]
    threshold: float
    drifted_when: Callable = field(default=lambda score, threshold: score < threshold)


def run_custom_test(
    test: CustomDriftTest,
    counts: DataFrame,
    batches: Sequence[str],
    column_types: dict[str, str],
) -> DataFrame:
    """Run a custom test on the columns whose type it allows; other columns are skipped."""
    columns = [c for c, t in column_types.items() if t in test.allowed_types]
    scored = test.score(counts, batches, columns)
    return scored.select(
        F.lit(test.name).alias("test"),
        *KEYS,
        "score",
        F.coalesce(test.drifted_when(F.col("score"), F.lit(test.threshold)), F.lit(False)).alias("drifted"),
    )


def anderson_p_score(counts: DataFrame, batches: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Score function for the custom-test interface: the Anderson-Darling p-value."""
    return anderson_darling(counts, batches, columns).select(*KEYS, F.col("p_value").alias("score"))
