"""Row updates expressed as projections: Parquet has no UPDATE, so a change is a new version of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns on rows matching ``predicate``; other rows and columns are unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[
        F.when(hit, values[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in df.columns
    ])


def update_from(target: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` from the matching source row; NULL in the source overwrites.

    A left join with a match flag, not ``coalesce``, so NULL is kept as a value.
    """
    src = source.select(*[F.col(k).alias(f"__k_{k}") for k in key], *[F.col(c).alias(f"__v_{c}") for c in columns]).withColumn("__hit", F.lit(True))
    cond = None
    for k in key:
        c = target[k] == src[f"__k_{k}"]
        cond = c if cond is None else cond & c
    j = target.join(src, cond, "left")
    return j.select(*[
        F.when(F.col("__hit"), F.col(f"__v_{c}")).otherwise(target[c]).alias(c) if c in columns else target[c]
        for c in target.columns
    ])
