"""Comparing two states of a table by business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwise.operators.scd2 import changed_column_names


def compare_states(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys that were added, removed or changed between two states with one row per key.

    Returns record_id, effect (``added``, ``removed`` or ``changed``), the
    names of the changed columns, comma-separated in the given order and empty
    unless changed, and ``row``, the new state's whole row (NULL if removed).
    NULL equals NULL and differs from any value.
    """
    old = before.select(F.col(key).alias("__old_id"), F.struct(*columns).alias("__old"))
    new = after.select(F.col(key).alias("__new_id"), F.struct(*after.columns).alias("row"))
    both = old.join(new, F.col("__old_id") == F.col("__new_id"), "full")
    there, here = F.col("__old_id").isNotNull(), F.col("__new_id").isNotNull()
    changed = changed_column_names({c: (F.col(f"row.{c}"), F.col(f"__old.{c}")) for c in columns}, null_safe=True)
    changed = F.when(there & here, changed).otherwise("")
    effect = F.when(~there, "added").when(~here, "removed").when(changed != "", "changed")
    compared = both.select(F.coalesce("__new_id", "__old_id").alias("record_id"), effect.alias("effect"), changed.alias("changed_columns"), "row")
    return compared.filter(F.col("effect").isNotNull())


def differing_rows(before: DataFrame, after: DataFrame, buckets: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """The rows of both states that may differ: those in hash buckets whose sums differ.

    Equal rows share a hash and so a bucket.  Only the buckets' sums are
    shuffled, so two equal states cost little more than reading them.  A
    difference stays hidden only if different rows share all 64 bits of a hash.
    """
    # A hash skips NULLs, so a value that moves to another column shows only in the flags.
    row_hash = F.xxhash64(*after.columns, *[F.col(c).isNull() for c in after.columns])
    bucket = F.pmod(row_hash, F.lit(buckets)).alias("__bucket")

    def signed(df: DataFrame, sign: int) -> DataFrame:
        halves = F.shiftright(row_hash, 32), row_hash.bitwiseAND(F.lit(0xFFFFFFFF))
        return df.select(bucket, (halves[0] * sign).alias("__high"), (halves[1] * sign).alias("__low"), F.lit(sign).alias("__n"))

    sums = signed(before, -1).unionByName(signed(after, 1)).groupBy("__bucket").agg(*[F.sum(c).alias(c) for c in ("__high", "__low", "__n")])
    differing = F.broadcast(sums.filter("__high != 0 OR __low != 0 OR __n != 0").select("__bucket"))
    old, new = (df.select("*", bucket).join(differing, "__bucket", "left_semi").select(after.columns) for df in (before, after))
    return old, new


def rows_beyond(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` without an equal row in ``before``, repeats counted, as ``exceptAll`` lists them."""
    old, new = differing_rows(before, after)
    return new.exceptAll(old)
