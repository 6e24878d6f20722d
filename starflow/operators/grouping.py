"""Grouping by text the way the warehouse compares it.

Grouping on ``lower(rtrim(x))`` and showing ``min(x)`` needs a string
aggregate buffer, which Spark runs as a sort-based aggregate. To keep that off
the large input, rows are first hash-aggregated on the raw spellings (which
collapses them to the distinct spellings and their partial sums) and only
that small result is folded by match key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import text_key


def group_text(
    df: DataFrame,
    text_cols: Sequence[str],
    exact_cols: Sequence[str] = (),
    sums: Sequence[str] = (),
    counts: Sequence[tuple[str, Column]] = (),
    mins: Sequence[str] = (),
) -> DataFrame:
    """Group ``df`` by match keys of ``text_cols`` and exact ``exact_cols``.

    Each text column is shown by its binary-smallest spelling; NULL is a group
    of its own and a blank value another. ``sums`` are numeric columns added
    up per group; ``counts`` are ``(name, condition)`` pairs counting the rows
    where the condition holds (``F.lit(True)`` counts every row); ``mins``
    are columns whose smallest value is kept.
    """
    text_cols, exact_cols = list(text_cols), list(exact_cols)
    partial = (
        [F.sum(c).alias(c) for c in sums]
        + [F.count_if(cond).alias(name) for name, cond in counts]
        + [F.min(c).alias(c) for c in mins]
    )
    grouped = df.groupBy(*text_cols, *exact_cols)
    raw = grouped.agg(*partial) if partial else df.select(*text_cols, *exact_cols).distinct()
    keys = [text_key(c).alias(f"__key_{i}") for i, c in enumerate(text_cols)]
    measures = list(sums) + [name for name, _ in counts]
    folded = raw.groupBy(*keys, *exact_cols).agg(
        *[F.min(c).alias(c) for c in text_cols],
        *[F.sum(c).alias(c) for c in measures],
        *[F.min(c).alias(c) for c in mins],
    )
    return folded.select(*text_cols, *exact_cols, *measures, *mins)


def text_groups(df: DataFrame, text_cols: Sequence[str], exact_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct groups of ``df`` by match keys, with display spellings and keys.

    The result has the display columns plus ``__key_<i>`` match-key columns
    for joining back to rows.
    """
    text_cols, exact_cols = list(text_cols), list(exact_cols)
    raw = df.select(*text_cols, *exact_cols).distinct()
    keys = [text_key(c).alias(f"__key_{i}") for i, c in enumerate(text_cols)]
    return raw.groupBy(*keys, *exact_cols).agg(*[F.min(c).alias(c) for c in text_cols])
