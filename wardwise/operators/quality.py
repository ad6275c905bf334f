"""Data quality checks and load monitoring as DataFrame operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwise.functions.dates import boundaries_crossed, ts_lit
from wardwise.operators.keys import rank_rows

NULL_KEY_CHECK = "Null Key Fields Check"


def null_key_check(df: DataFrame, table: str, required: Sequence[str], at: datetime) -> DataFrame:
    """One audit row: rows with any required column NULL; FAILED when above 0.

    Empty or blank strings are not NULL.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    counted = df.agg(F.count_if(any_null).alias("record_count"))
    n = F.col("record_count")
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(NULL_KEY_CHECK).alias("check_name"),
        F.when(n > 0, "FAILED").otherwise("PASSED").alias("check_result"),
        n.alias("record_count"),
        F.when(n > 0, F.format_string("Found %d records with null key fields", n)).otherwise("").alias("error_details"),
        ts_lit(at).alias("check_date"),
    )


def failure_message(step: str, error: BaseException | str) -> str:
    return f"ETL Pipeline failed at step: {step}. Error: {error}"


def load_status(state: DataFrame, as_of: datetime, overdue_hours: int = 24, stuck_minutes: int = 30) -> DataFrame:
    """Health per feed from its current control row.

    First match wins: OVERDUE past ``overdue_hours`` hour boundaries since the
    last success, FAILED, STUCK when RUNNING past ``stuck_minutes`` minute
    boundaries since the last update, else OK.
    """
    a = ts_lit(as_of)
    hours = boundaries_crossed("hour", F.col("last_successful_load"), a)
    minutes = boundaries_crossed("minute", F.col("updated_date"), a)
    return state.select(
        "table_name", "load_status", "last_successful_load", "records_loaded",
        hours.alias("hours_since_last_load"),
        F.when(hours > overdue_hours, "OVERDUE")
        .when(F.col("load_status") == "FAILED", "FAILED")
        .when((F.col("load_status") == "RUNNING") & (minutes > stuck_minutes), "STUCK")
        .otherwise("OK")
        .alias("health_status"),
    )


def state_as_of(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per table_name the control row with the latest updated_date (at or before as_of)."""
    if as_of is not None:
        log = log.filter(F.col("updated_date") <= ts_lit(as_of))
    cols = log.columns
    order = [F.col("updated_date").alias("__o0")]
    if "log_seq" in cols:
        order.append(F.col("log_seq").alias("__o1"))
    packed = F.struct(*order, *[F.col(c) for c in cols])
    return log.groupBy("table_name").agg(F.max(packed).alias("__r")).select(*[F.col(f"__r.{c}").alias(c) for c in cols])


def quality_summary(audit: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Audit rows from ``days`` back (no upper bound) by table, check and result."""
    recent = audit.filter(F.col("check_date") >= ts_lit(as_of - timedelta(days=days)))
    return recent.groupBy("table_name", "check_name", "check_result").agg(
        F.count(F.lit(1)).alias("check_count"), F.max("check_date").alias("last_check_date")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and record_count per table, all rows included."""
    frames = [df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(n).alias("table_name"), "record_count")
              for n, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def contract_check(df: DataFrame, table: str, widths: dict[str, int], required: Sequence[str]) -> DataFrame:
    """Violations per column and rule, zero counts included.

    max_length: values longer than the declared width in characters.
    not_null: NULLs in a required column.  One aggregate pass over the feed.
    """
    exprs, labels = [], []
    for col, width in widths.items():
        exprs.append(F.count_if(F.length(F.col(col)) > width).alias(f"c{len(exprs)}"))
        labels.append((col, "max_length", width))
    for col in required:
        exprs.append(F.count_if(F.col(col).isNull()).alias(f"c{len(exprs)}"))
        labels.append((col, "not_null", None))
    counted = df.agg(*exprs)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.lit(w).cast("int").alias("width"),
                 F.col(f"c{i}").cast("long").alias("violations"))
        for i, (c, r, w) in enumerate(labels)
    ]
    return counted.select(F.explode(F.array(*cells)).alias("v")).select(
        F.lit(table).alias("table_name"), "v.column_name", "v.rule", "v.width", "v.violations"
    )


def broken_columns(columns: Sequence[str], widths: dict[str, int], required: Sequence[str]) -> Column:
    """Comma-separated names of a row's columns that are too long or missing, in column order; NULL if none."""
    def broken(name: str) -> Column:
        too_long = F.length(name) > widths[name] if name in widths else F.lit(False)
        return too_long | F.col(name).isNull() if name in required else too_long

    names = F.concat_ws(",", *[F.when(broken(c), c) for c in columns if c in widths or c in required])
    return F.when(names != "", names)


def load_attempts(log: DataFrame) -> DataFrame:
    """Every load attempt of a load-control log with its end, outcome and duration.

    An attempt is a RUNNING row; the feed's next row ends it if that is SUCCESS or
    FAILED.  Otherwise the attempt never finished and has no end.  The window is
    partitioned by feed: the log holds a few rows per feed and run.
    """
    by_feed = Window.partitionBy("table_name").orderBy("updated_date")
    after = F.lead(F.struct("load_status", "updated_date", "records_loaded")).over(by_feed)
    attempts = log.withColumn("__next", after).filter(F.col("load_status") == "RUNNING")
    ended = F.col("__next.load_status").isin("SUCCESS", "FAILED")
    started, finished = F.col("updated_date"), F.when(ended, F.col("__next.updated_date"))
    return attempts.select(
        "table_name", started.alias("started_at"), finished.alias("finished_at"),
        F.when(ended, F.col("__next.load_status")).otherwise("UNFINISHED").alias("outcome"),
        boundaries_crossed("second", started, finished).cast("long").alias("duration_seconds"),
        F.when(ended, F.col("__next.records_loaded")).cast("int").alias("records_loaded"),
    )


def duplicate_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys held by more than one row: rows, distinct rows, exact repeats, deliveries.

    Two aggregations, each combined map-side first: identical rows collapse
    before the shuffle, so a very frequent key is not gathered in one task.
    """
    cols = df.columns
    distinct = df.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct.groupBy(key).agg(
        F.sum("__n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("load_timestamp").alias("deliveries"),
    )
    return per_key.filter(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("key_value"),
        F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        F.col("deliveries").cast("long"),
    )


def referential_check(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL references with no parent row, with the number of child rows each."""
    refs = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parents = parent.filter(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("__p")).distinct()
    orphans = refs.join(parents, refs["value"] == parents["__p"], "left_anti")
    return orphans.select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                          "value", F.col("rows").cast("long"))


def group_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact 25th and 75th percentiles per group, linearly interpolated.

    With n sorted values v0..v(n-1), percentile p sits at (n-1)p between two
    neighbours.  The values are ranked by one distributed sort on
    (group, value), so a group holding a large share of the rows is split
    over many tasks instead of being collected into one.
    """
    vals = df.filter(F.col(value).isNotNull()).select(F.col(group).alias("__g"), F.col(value).alias("__v"))
    ranked, _ = rank_rows(vals, ["__g", "__v"], "__rank")
    bounds = ranked.groupBy(F.col("__g").alias("__bg")).agg(F.min("__rank").alias("__first"), F.count(F.lit(1)).alias("__n"))
    pos = {p: (F.col("__n") - 1) * p for p in (0.25, 0.75)}
    with_pos = ranked.join(bounds, F.col("__g").eqNullSafe(F.col("__bg"))).select(
        "__g", "__v", (F.col("__rank") - F.col("__first")).alias("__i"), "__n"
    )
    picks = []
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        lo, hi = F.floor(pos[p]), F.ceil(pos[p])
        picks.append(F.min(F.when(F.col("__i") == lo, F.col("__v").cast("double"))).alias(f"{name}_lo"))
        picks.append(F.min(F.when(F.col("__i") == hi, F.col("__v").cast("double"))).alias(f"{name}_hi"))
    needed = with_pos.filter(
        reduce(lambda a, b: a | b, [(F.col("__i") == F.floor(pos[p])) | (F.col("__i") == F.ceil(pos[p])) for p in (0.25, 0.75)])
    )
    agg = needed.groupBy("__g", "__n").agg(*picks)
    out = [F.col("__g").alias(group)]
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        frac = pos[p] - F.floor(pos[p])
        out.append((F.col(f"{name}_lo") + (F.col(f"{name}_hi") - F.col(f"{name}_lo")) * frac).alias(name))
    return agg.select(*out)


def approx_group_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group; each is a value of the group.

    ``percentile_approx`` keeps a bounded summary per group and merges it
    map-side, so memory does not grow with a group's size.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.75], accuracy)
    return df.filter(F.col(value).isNotNull()).groupBy(group).agg(q.alias("__q")).select(
        group, F.col("__q")[0].cast("double").alias("q1"), F.col("__q")[1].cast("double").alias("q3")
    )


def iqr_outliers(df: DataFrame, group: str, value: str, quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows outside [q1 - k iqr, q3 + k iqr] of their group, with the direction."""
    qs = quartiles.withColumnRenamed(group, "__qg")
    j = df.filter(F.col(value).isNotNull()).join(qs, df[group].eqNullSafe(qs["__qg"]))
    v = F.col(value).cast("double")
    iqr = F.col("q3") - F.col("q1")
    direction = F.when(v < F.col("q1") - k * iqr, "low").when(v > F.col("q3") + k * iqr, "high")
    return j.withColumn("direction", direction).filter(F.col("direction").isNotNull()).drop("__qg")


def change_jumps(daily: DataFrame, day: str, amount: str, threshold: float, first_day: date) -> DataFrame:
    """Days whose amount moves from the previous day's by more than ``threshold`` of it.

    The previous day is found by an equi-join on day - 1 rather than a window,
    so the plan has no single-partition step.
    """
    prev = daily.select((F.date_add(F.col(day), 1)).alias("__d"), F.col(amount).alias("previous_revenue"))
    j = daily.join(prev, daily[day] == prev["__d"]).filter(F.col(day) >= F.lit(first_day))
    change = F.col(amount) - F.col("previous_revenue")
    j = j.filter((F.col("previous_revenue") > 0) & (F.abs(change) > F.col("previous_revenue") * F.lit(Decimal(str(threshold)))))
    return j.select(
        F.col(day), F.col(amount), "previous_revenue",
        (change.cast("double") / F.col("previous_revenue").cast("double")).alias("change_ratio"),
    )
