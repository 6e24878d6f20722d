"""Dense surrogate keys without moving all rows to one partition.

A global ``row_number()`` sorts every row in a single task. Instead rows are
range-partitioned on a total order, sorted within partitions and written to
the scratch folder (so the sampled boundaries and row positions are fixed
even if tasks are retried). Each row's key is then the table's current
maximum, plus the row count of all earlier partitions, plus its position in
its own partition. Only one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` in ``df``, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
    written: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1`` to ``start + n``.

    ``order`` must be a total order over the rows (no two rows equal on it);
    then reruns over the same input give every row the same key. The input
    is computed once and written to the scratch folder, so its keys never
    change on reuse. ``written``: the rows come from a written result at
    little cost and are not written again first.
    """
    spark = df.sparkSession
    rows = df if written else materialize(df)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each row's range partition and position within it are stored with the
    # row, so the written rows can be read back in any split.
    placed = materialize(
        rows.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__slot", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("__slot"), _POSITION_BITS)
    position = F.col("__slot") - F.shiftleft(part, _POSITION_BITS)
    sizes = dict(placed.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=0) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), part.cast("int") + 1)
    return placed.withColumn(id_col, F.lit(start).cast("long") + offset + position + 1).drop("__slot")
