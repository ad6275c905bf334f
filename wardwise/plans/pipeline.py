"""The nightly warehouse job: check three feeds, load dimensions and facts, refresh marts.

Steps run in order and each load publishes on its own, so a failure keeps
the loads already published.  The failing step is recorded in the audit log
and the error re-raised to the caller.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwise.functions.dates import key_to_date, month_start, next_month, ts_lit
from wardwise.operators.calendar import Calendar
from wardwise.operators.keys import max_key
from wardwise.operators.quality import contract_check, failure_message, null_key_check
from wardwise.plans import loads, reports
from wardwise.plans.changes import written_since
from wardwise.plans.control import LoadControl
from wardwise.plans.loads import FeedLoad
from wardwise.plans.schemas import FEEDS, TABLES, WIDTHS
from wardwise.sources.staging import Staging
from wardwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_CALENDAR = Calendar(date(2020, 1, 1), date(2025, 12, 31))

REQUIRED = {
    "patients_raw": ["patient_id", "first_name", "last_name"],
    "doctors_raw": ["doctor_id", "first_name", "last_name", "specialization"],
    "admissions_raw": ["admission_id", "patient_id", "doctor_id", "admission_date"],
}

STEP_CHECKS, STEP_DIMENSIONS, STEP_FACTS, STEP_MARTS = (
    "Data Quality Checks", "Dimension Loading", "Fact Loading", "Analytics Population",
)

RUN_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("load_status", T.StringType()),
    T.StructField("inserted", T.LongType()), T.StructField("updated", T.LongType()),
    T.StructField("records_loaded", T.LongType()), T.StructField("last_successful_load", T.TimestampNTZType()),
])


class QualityGateError(RuntimeError):
    pass


def open_warehouse(spark: SparkSession, root: str, at: datetime = datetime(1900, 1, 1)) -> Warehouse:
    """Open the hospital warehouse under ``root``; a new one gets its control seed."""
    wh = Warehouse.open(spark, root, TABLES)
    LoadControl(wh).seed(at)
    return wh


def audit(wh: Warehouse, rows: DataFrame | list[tuple]) -> DataFrame:
    """Append audit rows with new audit ids; returns the rows as written."""
    start = max_key(wh.read("data_quality_audit"), "audit_id")
    spark = wh.spark
    if isinstance(rows, list):
        schema = T.StructType([f for f in TABLES["data_quality_audit"].schema.fields if f.name != "audit_id"])
        rows = spark.createDataFrame(rows, schema)
    numbered = rows.withColumn("__i", F.monotonically_increasing_id()).coalesce(1)
    from pyspark.sql import Window

    numbered = numbered.withColumn("audit_id", F.row_number().over(Window.orderBy("__i")) + F.lit(start))
    written = numbered.drop("__i").collect()
    wh.append_log("data_quality_audit", spark.createDataFrame(written, numbered.drop("__i").schema))
    return spark.createDataFrame(written, numbered.drop("__i").schema)


def quality_checks(wh: Warehouse, staging: Staging, at: datetime) -> list[dict]:
    """The null-key check of each checked feed, one audit row each."""
    frames = [null_key_check(staging.frame(t), t, cols, at) for t, cols in REQUIRED.items()]
    combined = frames[0].unionByName(frames[1]).unionByName(frames[2])
    written = audit(wh, combined.collect())
    return [r.asDict() for r in written.orderBy("audit_id").collect()]


def column_rule_checks(wh: Warehouse, staging: Staging, at: datetime) -> None:
    """Count what breaks the declared column rules in all feeds, and keep the counts."""
    frames = [contract_check(staging.frame(table), table, WIDTHS[table], [key]) for table, key, _ in FEEDS.values()]
    wh.append_log("column_rule_audit", reduce(DataFrame.unionByName, frames).withColumn("check_date", ts_lit(at)))


@dataclass
class RunReport:
    loads: list[FeedLoad] = field(default_factory=list)
    checks: list[dict] = field(default_factory=list)
    duration_seconds: float = 0.0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(r.table_name, r.load_status, r.inserted, r.updated, r.records_loaded, r.last_successful_load) for r in self.loads]
        return spark.createDataFrame(rows, RUN_SCHEMA)


Loader = Callable[..., FeedLoad]


def default_loaders(doctor_history: bool = False, null_safe: bool = False, enforce_rules: bool = False) -> dict[str, Loader]:
    return {
        "patients": lambda wh, c, s, ts, cal: loads.load_patients(wh, c, s.frame("patients_raw"), ts, null_safe=null_safe, enforce_rules=enforce_rules),
        "doctors": lambda wh, c, s, ts, cal: loads.load_doctors(wh, c, s.frame("doctors_raw"), ts, history=doctor_history, enforce_rules=enforce_rules),
        "admissions": lambda wh, c, s, ts, cal: loads.load_admissions(wh, c, s.frame("admissions_raw"), ts, cal, enforce_rules),
        "procedures": lambda wh, c, s, ts, cal: loads.load_procedures(wh, c, s.frame("procedures_raw"), ts, cal, enforce_rules),
    }


def refresh_daily_metrics(wh: Warehouse, day: date, at: datetime) -> DataFrame:
    """Replace one day of the daily mart."""
    rows = reports.daily_metrics(wh.read("fact_admission"), wh.read("fact_procedure"), day, at)
    return replace_periods(wh, "daily_hospital_metrics", rows, [day], at)


def refresh_department_performance(wh: Warehouse, month: date, at: datetime) -> DataFrame:
    """Replace one month of the department mart; NULL departments are reported."""
    month = validate_month(month)
    rows, invalid = reports.department_performance(wh.read("fact_admission"), wh.read("dim_doctor"), month, at)
    left_out = invalid.count()
    if left_out:
        log.warning("department_performance %s: %d stays have a doctor without department", month, left_out)
    return replace_periods(wh, "department_performance", rows, [month], at)


def refresh_changed_months(wh: Warehouse, since: datetime) -> list[date]:
    """Replace the months of the department mart whose stays were inserted or updated after ``since``.

    Late discharges and corrections so reach past months, and other months
    keep their rows.  A month's ``created_date`` is the last load that touched
    it.  Stays whose doctor has no department are left out and their number is
    logged.  Returns the replaced months.
    """
    written = written_since(wh, "fact_admission", since).filter(F.col("updated_date") > ts_lit(since))
    found = reports.touched_months(written).collect()  # one for each month
    if not found:
        return []
    months = sorted(r.metric_month for r in found)
    in_months = F.trunc(key_to_date("admission_date_key"), "month").isin(months)
    stays, doctors = wh.read("fact_admission").filter(in_months), wh.read("dim_doctor")
    left_out = reports.department_stays(stays, doctors).filter(F.col("department").isNull()).count()
    if left_out:
        log.warning("department_performance: %d stays of %d changed months have a doctor without department", left_out, len(months))
    at = max(r.touched_at for r in found)
    last_day = next_month(months[-1]) - timedelta(days=1)
    rows = reports.department_performance_all_months(stays, doctors, months[0], last_day, at)
    touched = wh.spark.createDataFrame(found, "metric_month date, touched_at timestamp_ntz")
    rows = rows.join(F.broadcast(touched), "metric_month").withColumn("created_date", F.col("touched_at"))
    replace_periods(wh, "department_performance", rows, months, at)
    return months


def validate_month(value: date | datetime) -> date:
    """A period argument becomes the first day of its month."""
    if isinstance(value, datetime):
        value = value.date()
    if not isinstance(value, date):
        raise TypeError(f"not a date: {value!r}")
    return month_start(value)


def replace_periods(wh: Warehouse, table: str, rows: DataFrame, periods: list[date], at: datetime) -> DataFrame:
    """Replace whole periods of a mart; a period without rows is cleared.

    The written rows are checked to lie in the named periods before they are published.
    """
    spec = wh.specs[table]
    col = F.col(spec.period_col)
    run = wh.new_run()
    path = wh.stage(table, rows, run)
    written = wh.spark.read.schema(spec.schema).parquet(path)
    if not written.filter(~col.isin(*periods) | col.isNull()).isEmpty():
        raise ValueError(f"{table}: rows outside the periods being replaced")
    wh.commit(run, {table: path}, at, {table: [p.isoformat() for p in periods]})
    return written


COMPACT_AFTER = 8


def compact_if_needed(wh: Warehouse, table: str, at: datetime, limit: int = COMPACT_AFTER) -> bool:
    """Fold an upsert table into a new snapshot once it has ``limit`` live deltas.

    Readers of an upsert table deduplicate across its live folders; folding
    keeps that shuffle from growing with the number of loads.
    """
    commits = wh.table_commits(table)
    base = max((i for i, c in enumerate(commits) if c.mode == "snapshot"), default=0)
    if len(commits) - base <= limit:
        return False
    wh.compact(table, at)
    return True


def run_full_etl(
    wh: Warehouse,
    staging: Staging,
    load_ts: datetime,
    fail_on_quality: bool = False,
    calendar: Calendar = DEFAULT_CALENDAR,
    loaders: dict[str, Loader] | None = None,
) -> RunReport:
    """One nightly run at ``load_ts``; returns per-feed counts and the run time."""
    started = time.monotonic()
    loaders = {**default_loaders(), **(loaders or {})}
    control = LoadControl(wh)
    control.seed(load_ts)
    report = RunReport()
    step = STEP_CHECKS
    try:
        column_rule_checks(wh, staging, load_ts)
        report.checks = quality_checks(wh, staging, load_ts)
        failed = [c for c in report.checks if c["check_result"] == "FAILED"]
        if fail_on_quality and failed:
            names = ", ".join(c["table_name"] for c in failed)
            raise QualityGateError(f"null key check failed for {names}")
        step = STEP_DIMENSIONS
        for feed in ("patients", "doctors"):
            report.loads.append(loaders[feed](wh, control, staging, load_ts, calendar))
        step = STEP_FACTS
        for feed in ("admissions", "procedures"):
            report.loads.append(loaders[feed](wh, control, staging, load_ts, calendar))
        compact_if_needed(wh, "fact_admission", load_ts)
        step = STEP_MARTS
        refresh_daily_metrics(wh, load_ts.date(), load_ts)
        refresh_department_performance(wh, load_ts.date(), load_ts)
    except Exception as error:
        audit(wh, [("ETL_PIPELINE", step, "FAILED", 0, failure_message(step, error), load_ts)])
        raise
    report.duration_seconds = time.monotonic() - started
    log.info("warehouse run at %s finished in %.1f s", load_ts, report.duration_seconds)
    return report
