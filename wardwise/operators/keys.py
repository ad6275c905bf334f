"""Dense surrogate keys in business-key order, without a single-partition window.

A global ``row_number`` sorts everything in one task.  Instead the rows are
range-partitioned on the ordering columns, sorted within each partition and
materialized; the per-partition row counts (one number per partition) give
each partition's offset.  The result equals a global ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwise.session import checkpoint_root


def rank_rows(df: DataFrame, order_by: str | Sequence[str], rank_col: str, start: int = 0) -> tuple[DataFrame, int]:
    """Add ``rank_col`` = start + 1, start + 2, ... following ``order_by`` ascending.

    Returns the numbered rows and their count.  The order must be total
    (unique values), as business keys are.  Spark chooses the number of ranges
    by the size of the data.  The ordered rows are checkpointed, so later
    actions see the same numbering even if tasks are retried.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    checkpoint_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = dict(ordered.groupBy("__pid").count().collect())
    if not counts:
        return df.withColumn(rank_col, F.lit(None).cast("long")), 0
    offsets, running = [], start
    for pid in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__pid") + 1)
    local = F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ordered.withColumn(rank_col, offset_of + local + 1).drop("__pid", "__pos"), running - start


def assign_keys(
    new_keys: DataFrame,
    business_key: str | Sequence[str],
    surrogate: str,
    after: int,
) -> tuple[DataFrame, int]:
    """Number distinct business keys after the existing maximum ``after``; returns rows and count."""
    return rank_rows(new_keys, business_key, surrogate, start=after)


def max_key(df: DataFrame, surrogate: str) -> int:
    """Largest surrogate key in use, 0 for an empty table."""
    value = df.agg(F.max(surrogate)).first()[0]
    return int(value or 0)
