"""Latest delivered row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = "__order"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str = "load_timestamp") -> DataFrame:
    """One row per non-NULL key: the greatest ``order_by``, ties to the greatest row.

    Ties compare all columns left to right with NULL lowest, so exact repeats
    collapse and the choice never depends on partitioning.  A ``max`` over a
    struct sorts its input.  Rows are dealt by the first key beforehand, so that
    each is shuffled and sorted once, in partitions of the shuffle's size; a
    partial aggregation would sort every whole file split and spill it.  Later
    joins on that key find the rows already in place.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    packed = F.struct(F.col(order_by).alias(_ORDER), *[F.col(c) for c in cols if c not in (*keys, order_by)])
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    latest = present.repartition(keys[0]).groupBy(*keys).agg(F.max(packed).alias("__row"))
    places = {order_by: f"__row.{_ORDER}"} | {k: k for k in keys}
    return latest.select(*[F.col(places.get(c, f"__row.{c}")).alias(c) for c in cols])


def null_key_rows(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key is NULL, kept for quarantine."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.filter(cond)
