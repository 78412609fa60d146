"""Row-level evaluation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row before later filters.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the condition, where they are no longer shared: a parse
    referenced ten times would run ten times per row.  A one-element
    ``inline`` generator keeps conditions on its output above it, so each
    parse runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
