"""Top-k selection and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``keys`` ascending,
    NULL first. Spark plans this as a bounded top-k per partition."""
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*order).limit(k)


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` as a double, not rounded."""
    return part.cast("double") * F.lit(100.0) / whole.cast("double")


def share_of_rows(counts: DataFrame, count_col: str, source: DataFrame) -> Column:
    """Percentage of ``count_col`` over the row count of ``source``.

    The total is an uncorrelated scalar subquery: Spark computes it once and
    inlines it, so nothing is joined or moved to a single partition.
    """
    total = source.select(F.count(F.lit(1))).scalar()
    return percent(F.col(count_col), total)
