"""Type 2 slowly changing dimensions as one set-based merge per load.

A dimension holds every version of a business key.  A load compares the
latest staged row of each key with its current version: unseen keys open a
first version, keys whose tracked columns changed close the current version
one second before the load and open a new one.  Everything else is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwise.functions.dates import ts_lit
from wardwise.operators.dedupe import latest_per_key
from wardwise.operators.keys import assign_keys, max_key, rank_rows

HISTORY_COLUMNS = ["effective_start_date", "effective_end_date", "is_current", "created_date", "updated_date"]


def differs(new: Column, old: Column, null_safe: bool) -> Column:
    """Whether a tracked value changed.

    By default a NULL on either side counts as equal, as a plain ``<>`` does in
    SQL; with ``null_safe`` two values differ unless both are NULL or equal.
    """
    if null_safe:
        return ~new.eqNullSafe(old)
    return F.coalesce(new != old, F.lit(False))


def any_differs(pairs: Sequence[tuple[Column, Column]], null_safe: bool) -> Column:
    if not pairs:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [differs(n, o, null_safe) for n, o in pairs])


def changed_column_names(pairs: dict[str, tuple[Column, Column]], null_safe: bool) -> Column:
    """Comma-separated names of the changed columns, in the given order; '' if none."""
    flags = [F.when(differs(n, o, null_safe), F.lit(name)) for name, (n, o) in pairs.items()]
    return F.concat_ws(",", *flags)


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


@dataclass
class MergeResult:
    snapshot: DataFrame
    inserted: int
    versioned: int

    @property
    def records_loaded(self) -> int:
        return self.inserted + self.versioned


def _open_versions(rows: DataFrame, surrogate: str, business_key: str, attributes: Sequence[str], load_ts: datetime) -> DataFrame:
    ts = ts_lit(load_ts)
    return rows.select(
        F.col(surrogate).cast("long").alias(surrogate),
        F.col(business_key),
        *[F.col(c) for c in attributes],
        ts.alias("effective_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        ts.alias("created_date"),
        ts.alias("updated_date"),
    )


def scd2_merge(
    dim: DataFrame,
    staged: DataFrame,
    business_key: str,
    surrogate: str,
    attributes: Sequence[str],
    tracked: Sequence[str],
    load_ts: datetime,
    null_safe: bool = False,
) -> MergeResult:
    """Merge the latest staged row per key into all versions of a dimension.

    ``staged`` holds one row per business key.  New keys are numbered first,
    then new versions, each in business-key order after the existing maximum.
    Only the business keys are sorted for that, not whole rows.
    With no tracked columns the load is insert-only.
    """
    columns = [surrogate, business_key, *attributes, *HISTORY_COLUMNS]
    current = current_rows(dim).select(
        F.col(business_key).alias("__bk"),
        *[F.col(c).alias(f"__cur_{c}") for c in tracked],
    ).withColumn("__known", F.lit(True))
    joined = staged.join(current, staged[business_key] == current["__bk"], "left")
    new_ids = joined.filter(F.col("__known").isNull()).select(business_key)
    start = max_key(dim, surrogate)
    numbered, inserted = assign_keys(new_ids, business_key, surrogate, start)
    new_keyed = staged.join(numbered, business_key)
    parts = [dim.select(*columns), _open_versions(new_keyed, surrogate, business_key, attributes, load_ts)]
    versioned = 0
    if tracked:
        change = any_differs([(F.col(c), F.col(f"__cur_{c}")) for c in tracked], null_safe)
        changed = joined.filter(F.col("__known") & change).select(business_key)
        renumbered, versioned = assign_keys(changed, business_key, surrogate, start + inserted)
        if versioned:
            changed_keyed = staged.join(renumbered, business_key)
            closing = renumbered.select(F.col(business_key).alias("__ck")).withColumn("__closing", F.lit(True))
            flagged = dim.join(closing, dim[business_key] == closing["__ck"], "left")
            closes = F.col("is_current") & F.col("__closing").isNotNull()
            end = ts_lit(load_ts - timedelta(seconds=1))
            expired = flagged.select(
                *[F.col(c) for c in [surrogate, business_key, *attributes, "effective_start_date"]],
                F.when(closes, end).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
                F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
                F.col("created_date"),
                F.when(closes, ts_lit(load_ts)).otherwise(F.col("updated_date")).alias("updated_date"),
            )
            parts = [expired, _open_versions(new_keyed, surrogate, business_key, attributes, load_ts),
                     _open_versions(changed_keyed, surrogate, business_key, attributes, load_ts)]
    snapshot = reduce(lambda a, b: a.unionByName(b), parts)
    return MergeResult(snapshot=snapshot, inserted=inserted, versioned=versioned)


def scd2_versions(dim: DataFrame, business_key: str) -> DataFrame:
    """Version number (from 1, by start) and version count per key.

    The window is partitioned by key; a key has at most one version per load,
    so no partition grows with the data.
    """
    by_key = Window.partitionBy(business_key)
    return dim.select(
        "*",
        F.row_number().over(by_key.orderBy("effective_start_date")).cast("int").alias("version_number"),
        F.count(F.lit(1)).over(by_key).cast("int").alias("version_count"),
    )


def version_at(rows: DataFrame, dim: DataFrame, business_key: str, at: str, columns: dict[str, str]) -> DataFrame:
    """Each row with values of its key's version valid at the time in column ``at``.

    A version holds from its start until the next one starts.  ``columns`` maps
    the dimension's columns to the names they get; they are NULL before a key's
    first version.  At most one version matches, so rows never multiply.
    """
    until = F.lead("effective_start_date").over(Window.partitionBy(business_key).orderBy("effective_start_date"))
    versions = dim.select(
        F.col(business_key).alias("__vk"), F.col("effective_start_date").alias("__from"), until.alias("__until"),
        *[F.col(c).alias(name) for c, name in columns.items()],
    )
    valid = (F.col(at) >= F.col("__from")) & (F.col("__until").isNull() | (F.col(at) < F.col("__until")))
    return rows.join(versions, (rows[business_key] == F.col("__vk")) & valid, "left").drop("__vk", "__from", "__until")


def run_of(ts: Column, schedule: Sequence[datetime]) -> Column:
    """The first scheduled run at or after ``ts``; NULL after the last run."""
    runs = F.array(*[ts_lit(r) for r in sorted(schedule)])
    return F.element_at(F.filter(runs, lambda r: r >= ts), 1)


def opened_versions(per_run: DataFrame, business_key: str, tracked: Sequence[str], null_safe: bool) -> DataFrame:
    """Of one row per key and run, those that open a version.

    A row is compared with the version open at that time, which need not be the
    row before it.  So each key's rows are folded in run order, as an array
    that holds at most one row for each run.
    """
    names = per_run.columns
    by_run = F.array_sort(F.collect_list(F.struct("__run_at", *[c for c in names if c != "__run_at"])))

    def fold(opened: Column, row: Column) -> Column:
        last = F.element_at(opened, -1)
        return F.when(any_differs([(row[c], last[c]) for c in tracked], null_safe), F.concat(opened, F.array(row))).otherwise(opened)

    rows = per_run.groupBy(F.col(business_key).alias("__key")).agg(by_run.alias("__rows"))
    first, later = F.slice("__rows", 1, 1), F.slice("__rows", 2, F.size("__rows"))
    return rows.select(F.explode(F.aggregate(later, first, fold)).alias("__row")).select(*[F.col(f"__row.{c}").alias(c) for c in names])


def as_of_run(dim: DataFrame, run_at: datetime) -> DataFrame:
    """A dimension's versions as the run at ``run_at`` left them; later runs' versions and closings are undone."""
    run = ts_lit(run_at)
    closed = F.coalesce(F.col("effective_end_date") < run, F.lit(False))
    changed = {
        "effective_end_date": F.when(closed, F.col("effective_end_date")),
        "is_current": ~closed,
        "updated_date": F.when(closed, F.col("updated_date")).otherwise(F.col("created_date")),
    }
    return dim.filter(F.col("effective_start_date") <= run).select(*[changed[c].alias(c) if c in changed else F.col(c) for c in dim.columns])


def run_counts(dim: DataFrame, business_key: str, schedule: Sequence[datetime]) -> DataFrame:
    """What each scheduled run did, zeros included, and the size of the dimension that it left.

    Returns run_date, new_ids, new_versions, snapshot_rows and current_rows.
    The versions are read twice, however many runs there were.
    """
    runs = F.explode(F.array(*[ts_lit(at) for at in schedule])).alias("run_date")
    first = F.min("effective_start_date")
    new_ids = dim.groupBy(business_key).agg(first.alias("run_date")).groupBy("run_date").agg(F.count("*").alias("new_ids"))
    # A row for each pair of runs at most, then for each run that saw it.
    spans = dim.groupBy("effective_start_date", "effective_end_date").agg(F.count("*").alias("n")).select("*", runs)
    spans = spans.filter("effective_start_date <= run_date").groupBy("run_date").agg(
        F.expr("sum(if(effective_start_date = run_date, n, 0))").alias("opened"), F.sum("n").alias("snapshot_rows"),
        F.expr("sum(if(effective_end_date < run_date, 0, n))").alias("current_rows"))
    found = dim.sparkSession.range(1).select(runs).join(spans, "run_date", "left").join(new_ids, "run_date", "left").fillna(0)
    return found.select("run_date", "new_ids", (F.col("opened") - F.col("new_ids")).alias("new_versions"), "snapshot_rows", "current_rows")


def scd2_backfill(
    staged: DataFrame,
    business_key: str,
    surrogate: str,
    attributes: Sequence[str],
    tracked: Sequence[str],
    schedule: Sequence[datetime],
    null_safe: bool = False,
    order_by: str = "load_timestamp",
) -> DataFrame:
    """All versions after a schedule of type 2 runs, computed in one pass.

    Equivalent to calling :func:`scd2_merge` once per scheduled run in order,
    each run reading the rows staged up to it.  Rows are first reduced to the
    latest per key and run, so a key contributes at most one row per run no
    matter how often it is delivered.  Keys follow the runs' order: each run
    numbers its new keys, then its new versions, in business-key order.
    """
    ts = F.col(order_by)
    placed = staged.withColumn("__run_at", run_of(ts, schedule)).filter(F.col("__run_at").isNotNull())
    cols = [business_key, *attributes]
    per_run = latest_per_key(placed.select(*cols, order_by, "__run_at"), [business_key, "__run_at"], order_by).select(*cols, "__run_at")
    by_key = Window.partitionBy(business_key).orderBy("__run_at")
    opens = opened_versions(per_run, business_key, tracked, null_safe)
    opens = opens.withColumn("__later", (F.row_number().over(by_key) > 1).cast("int"))
    keyed, _ = rank_rows(opens, ["__run_at", "__later", business_key], surrogate)
    nxt = F.lead("__run_at").over(Window.partitionBy(business_key).orderBy("__run_at"))
    return keyed.select(
        F.col(surrogate).cast("long").alias(surrogate),
        *[F.col(c) for c in cols],
        F.col("__run_at").alias("effective_start_date"),
        (nxt - F.expr("INTERVAL 1 SECOND")).alias("effective_end_date"),
        nxt.isNull().alias("is_current"),
        F.col("__run_at").alias("created_date"),
        F.coalesce(nxt, F.col("__run_at")).alias("updated_date"),
    )
