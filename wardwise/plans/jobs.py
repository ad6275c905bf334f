"""Ready-made warehouse jobs over a folder of staged feeds.

Each job takes a session and the folder holding ``patients_raw``,
``doctors_raw``, ``admissions_raw``, ``procedures_raw`` (and, for the
monitoring jobs, ``load_control_log`` and ``quality_audit_log``) as Parquet,
and returns a DataFrame.  Jobs that need a built warehouse run the nightly job
once per session and folder and share the result; jobs that change a
warehouse work on a fork of it, so they never disturb each other.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwise.functions.dates import boundaries_crossed, date_key, days_crossed, key_of, time_key, ts_lit
from wardwise.operators import quality
from wardwise.operators.compare import rows_beyond
from wardwise.operators.dedupe import latest_per_key
from wardwise.operators.keys import assign_keys
from wardwise.operators.scd2 import changed_column_names, current_rows, run_counts, scd2_versions, version_at
from wardwise.plans import loads, pipeline, reports
from wardwise.plans.changes import publish_changes
from wardwise.plans.cleaning import clean_patients, write_clean_zone
from wardwise.plans.control import SEED_DATE, LoadControl
from wardwise.plans.pipeline import (
    DEFAULT_CALENDAR, default_loaders, open_warehouse, refresh_daily_metrics, refresh_department_performance,
    replace_periods, run_full_etl, validate_month,
)
from wardwise.plans.schemas import DOCTOR_TRACKED, FEEDS, PATIENT_TRACKED
from wardwise.plans.withdrawal import withdraw_deliveries
from wardwise.session import scratch_path
from wardwise.sources.staging import Staging
from wardwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NIGHTLY = datetime(2025, 1, 1, 6, 0, 0)
AS_OF = datetime(2025, 1, 1, 12, 0, 0)
FIRST_DAY, LAST_DAY = date(2021, 1, 1), date(2024, 12, 31)
R1, R2 = datetime(2023, 1, 1, 6, 0, 0), datetime(2025, 1, 1, 6, 0, 0)

_built: dict[tuple, Warehouse] = {}


def staging(spark: SparkSession, sf_dir: str) -> Staging:
    return Staging.from_folder(spark, sf_dir)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return open_warehouse(spark, scratch_path(spark, label))


def _memo(spark: SparkSession, key: tuple, build) -> Warehouse:
    full = (spark.sparkContext.applicationId, *key)
    if full not in _built:
        _built[full] = build()
    return _built[full]


def nightly_warehouse(spark: SparkSession, sf_dir: str, load_ts: datetime = NIGHTLY) -> Warehouse:
    """The warehouse after one nightly run at ``load_ts`` over all staged rows."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, "nightly")
        run_full_etl(wh, staging(spark, sf_dir), load_ts)
        return wh

    return _memo(spark, ("nightly", sf_dir, load_ts), build)


def _fork(spark: SparkSession, wh: Warehouse, label: str) -> Warehouse:
    return wh.fork(scratch_path(spark, label))


# ------------------------------------------------------------- single run
def run_full_etl_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly job once into an empty warehouse; one row per feed load."""
    wh = new_warehouse(spark, "run")
    report = run_full_etl(wh, staging(spark, sf_dir), NIGHTLY)
    return report.to_frame(spark)


def load_patient_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nightly_warehouse(spark, sf_dir).read("dim_patient")


def load_admission_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nightly_warehouse(spark, sf_dir).read("fact_admission")


def load_procedure_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nightly_warehouse(spark, sf_dir).read("fact_procedure")


def _rejects(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return nightly_warehouse(spark, sf_dir).read(table).drop("run_at", "staged_values")


def admission_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rejects(spark, sf_dir, "admission_rejects")


def procedure_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rejects(spark, sf_dir, "procedure_rejects")


def warehouse_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return quality.row_counts({t: wh.read(t) for t in ("dim_patient", "dim_doctor", "fact_admission", "fact_procedure")})


def table_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five admission fact rows with the smallest keys."""
    return nightly_warehouse(spark, sf_dir).read("fact_admission").orderBy("admission_key").limit(5)


# ---------------------------------------------------------------- reports
def department_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.department_revenue(wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_doctor"), wh.read("dim_patient"), AS_OF)


def department_revenue_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.department_revenue(wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_doctor"), wh.read("dim_patient"), AS_OF, corrected=True)


def occupancy_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.occupancy_trends(nightly_warehouse(spark, sf_dir).read("fact_admission"), DEFAULT_CALENDAR, AS_OF)


def occupancy_trends_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.occupancy_trends(nightly_warehouse(spark, sf_dir).read("fact_admission"), DEFAULT_CALENDAR, AS_OF, corrected=True)


def top_procedures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_procedures(nightly_warehouse(spark, sf_dir).read("fact_procedure"), AS_OF, k=10)


def top_procedures_min_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_procedures(nightly_warehouse(spark, sf_dir).read("fact_procedure"), AS_OF, k=None, min_count=50)


def patient_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.patient_demographics(wh.read("dim_patient"), wh.read("fact_admission"), AS_OF)


def patient_demographics_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.patient_demographics(wh.read("dim_patient"), wh.read("fact_admission"), AS_OF, corrected=True)


def admission_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.admission_star(wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_patient"), wh.read("dim_doctor"), DEFAULT_CALENDAR)


def room_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.room_occupancy(nightly_warehouse(spark, sf_dir).read("fact_admission"), FIRST_DAY, LAST_DAY)


def revenue_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    daily = reports.daily_revenue(nightly_warehouse(spark, sf_dir).read("fact_admission"), spark, FIRST_DAY, LAST_DAY)
    return quality.change_jumps(daily, "day", "revenue", 0.5, date(2021, 1, 2))


def value_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    stays = nightly_warehouse(spark, sf_dir).read("fact_admission")
    qs = quality.group_quartiles(stays, "diagnosis_code", "treatment_cost")
    return quality.iqr_outliers(stays, "diagnosis_code", "treatment_cost", qs).select(
        "admission_id", "diagnosis_code", "treatment_cost", "q1", "q3", "direction")


def value_outliers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    stays = nightly_warehouse(spark, sf_dir).read("fact_admission")
    qs = quality.approx_group_quartiles(stays, "diagnosis_code", "treatment_cost")
    return quality.iqr_outliers(stays, "diagnosis_code", "treatment_cost", qs).select(
        "admission_id", "diagnosis_code", "treatment_cost", "q1", "q3", "direction")


def readmission_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.readmission_rates(wh.read("fact_admission"), wh.read("dim_patient"), wh.read("dim_doctor"))


def stay_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.stay_cube(wh.read("fact_admission"), wh.read("dim_patient"), wh.read("dim_doctor"))


def shift_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = nightly_warehouse(spark, sf_dir)
    return reports.shift_workload(wh.read("fact_admission"), wh.read("fact_procedure"), DEFAULT_CALENDAR)


def file_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of the rows of every delivered file, over all four feeds."""
    wh, st = nightly_warehouse(spark, sf_dir), staging(spark, sf_dir)
    tables = {"patients": "dim_patient", "doctors": "dim_doctor", "admissions": "fact_admission", "procedures": "fact_procedure"}
    parts = [reports.file_lineage(st.frame(raw), wh.read(tables[feed]), feed, key) for feed, (raw, key, _) in FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def reconcile_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys and money per feed: staged, loaded and rejected."""
    wh = nightly_warehouse(spark, sf_dir)
    st = staging(spark, sf_dir)
    specs = [
        ("patients", "patients_raw", "patient_id", None, current_rows(wh.read("dim_patient")), None),
        ("doctors", "doctors_raw", "doctor_id", None, current_rows(wh.read("dim_doctor")), None),
        ("admissions", "admissions_raw", "admission_id", "treatment_cost", wh.read("fact_admission"), wh.read("admission_rejects")),
        ("procedures", "procedures_raw", "procedure_id", "cost", wh.read("fact_procedure"), wh.read("procedure_rejects")),
    ]
    metrics = ["staged_keys", "staged_amount", "loaded_rows", "loaded_amount", "rejected_keys"]

    def part(name: str, df: DataFrame, **values) -> DataFrame:
        cols = [F.lit(name).alias("table_name")]
        for m in metrics:
            kind = "decimal(20,2)" if m.endswith("amount") else "long"
            cols.append((values[m] if m in values else F.lit(None)).cast(kind).alias(m))
        return df.agg(*cols[1:]).select(cols[0], *metrics)

    parts = []
    for name, raw, key, amount, loaded, rejects in specs:
        money = F.sum(amount) if amount else F.lit(None)
        parts.append(part(name, latest_per_key(st.frame(raw), key), staged_keys=F.count(F.lit(1)), staged_amount=money))
        parts.append(part(name, loaded, loaded_rows=F.count(F.lit(1)), loaded_amount=money))
        if rejects is not None:
            parts.append(part(name, rejects.filter(F.col(key).isNotNull()), rejected_keys=F.count_distinct(key)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    combined = stacked.groupBy("table_name").agg(*[F.max(m).alias(m) for m in metrics])
    return combined.select(
        "table_name", "staged_keys", "loaded_rows",
        F.coalesce("rejected_keys", F.lit(0)).cast("long").alias("rejected_keys"),
        "staged_amount", "loaded_amount",
        (F.col("staged_amount") - F.col("loaded_amount")).cast("decimal(20,2)").alias("amount_difference"),
    )


# ------------------------------------------------------------ staged feeds
def clean_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged patient feed cleaned, one latest row per patient; rows without an id are counted in the log."""
    cleaned, dropped = clean_patients(staging(spark, sf_dir).frame("patients_raw"))
    log.warning("clean_staging: %d rows without a patient id dropped", dropped.count())
    return cleaned


def latest_staged_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_per_key(staging(spark, sf_dir).frame("admissions_raw"), "admission_id")


def surrogate_keys(spark: SparkSession, sf_dir: str, cutoff: datetime = R1) -> DataFrame:
    """Keys for procedure ids: ids staged by ``cutoff`` first, then the rest, each in id order."""
    rows = staging(spark, sf_dir).frame("procedures_raw").filter(F.col("procedure_id").isNotNull())
    first_seen = rows.groupBy("procedure_id").agg(F.min("load_timestamp").alias("__first"))
    old = first_seen.filter(F.col("__first") <= ts_lit(cutoff)).select("procedure_id")
    new = first_seen.filter(F.col("__first") > ts_lit(cutoff)).select("procedure_id")
    old_keyed, n_old = assign_keys(old, "procedure_id", "procedure_key", 0)
    new_keyed, _ = assign_keys(new, "procedure_id", "procedure_key", n_old)
    return old_keyed.withColumn("is_new", F.lit(False)).unionByName(new_keyed.withColumn("is_new", F.lit(True)))


def _control_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/load_control_log.parquet")


def incremental_slice(spark: SparkSession, sf_dir: str, load_ts: datetime = datetime(2025, 1, 2, 6, 0, 0)) -> DataFrame:
    """Staged admissions after the admissions watermark and up to ``load_ts``."""
    state = quality.state_as_of(_control_log(spark, sf_dir)).filter(F.col("table_name") == "admissions")
    mark = state.select("last_successful_load").scalar()
    adm = staging(spark, sf_dir).frame("admissions_raw")
    ts = F.col("load_timestamp")
    return adm.filter((ts > mark) & (ts <= ts_lit(load_ts)))


def admission_time_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    adm = staging(spark, sf_dir).frame("admissions_raw")
    a, d = F.col("admission_date"), F.col("discharge_date")
    return adm.select(
        "admission_id", date_key(a).alias("admission_date_key"), time_key(a).alias("admission_time_key"),
        date_key(d).alias("discharge_date_key"), time_key(d).alias("discharge_time_key"),
        days_crossed(a, d).cast("int").alias("length_of_stay_days"),
    )


def boundary_datediff(spark: SparkSession, sf_dir: str) -> DataFrame:
    adm = staging(spark, sf_dir).frame("admissions_raw").filter(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    a, d = F.col("admission_date"), F.col("discharge_date")
    return adm.select(
        "admission_id", "admission_date", "discharge_date",
        *[boundaries_crossed(u, a, d).cast("long").alias(f"{u}s_crossed") for u in ("second", "minute", "hour", "day", "month", "year")],
    )


def staging_update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set a new phone and email on every staged row of the smallest patient id."""
    from wardwise.operators.facts import update_where

    pats = staging(spark, sf_dir).frame("patients_raw")
    target = pats.select(F.min("patient_id")).scalar()
    return update_where(pats, F.col("patient_id") == target, {"phone": F.lit("(555) 010-0000"), "email": F.lit("changed@mail.test")})


# -------------------------------------------------------------- monitoring
def load_control_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.state_as_of(_control_log(spark, sf_dir))


def load_run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.load_attempts(_control_log(spark, sf_dir))


def load_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.load_status(quality.state_as_of(_control_log(spark, sf_dir), AS_OF), AS_OF)


def quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    audit = spark.read.parquet(f"{sf_dir.rstrip('/')}/quality_audit_log.parquet")
    return quality.quality_summary(audit, AS_OF, days=7)


def report_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the report views over the nightly warehouse; returns how many rows each has, read by its name."""
    from wardwise.plans.views import register_report_views

    audit = spark.read.parquet(f"{sf_dir.rstrip('/')}/quality_audit_log.parquet")
    names = register_report_views(nightly_warehouse(spark, sf_dir), _control_log(spark, sf_dir), audit, DEFAULT_CALENDAR, AS_OF)
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS record_count FROM {name}" for name in names))


def null_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the three null-key checks into a new audit log; returns the audit rows."""
    from wardwise.plans.pipeline import quality_checks

    wh = new_warehouse(spark, "checks")
    quality_checks(wh, staging(spark, sf_dir), NIGHTLY)
    audit = wh.read("data_quality_audit").drop("audit_id")
    return audit.withColumn("record_count", F.col("record_count").cast("long"))


def contract_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What broke the declared column rules in each feed, as the nightly job counts it before its loads."""
    return nightly_warehouse(spark, sf_dir).read("column_rule_audit").drop("check_date")


def duplicate_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    st = staging(spark, sf_dir)
    ids = {"patients_raw": "patient_id", "doctors_raw": "doctor_id", "admissions_raw": "admission_id", "procedures_raw": "procedure_id"}
    frames = [quality.duplicate_check(st.frame(t), t, k) for t, k in ids.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def referential_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    st = staging(spark, sf_dir)
    rel = [
        ("admissions_raw", "patient_id", "patients_raw", "patient_id"),
        ("admissions_raw", "doctor_id", "doctors_raw", "doctor_id"),
        ("procedures_raw", "admission_id", "admissions_raw", "admission_id"),
        ("procedures_raw", "performing_doctor_id", "doctors_raw", "doctor_id"),
    ]
    frames = [quality.referential_check(st.frame(c), c, cc, st.frame(p), pc) for c, cc, p, pc in rel]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------- marts
def daily_hospital_metrics(spark: SparkSession, sf_dir: str, day: date = date(2025, 1, 1)) -> DataFrame:
    wh = _fork(spark, nightly_warehouse(spark, sf_dir), "daily")
    refresh_daily_metrics(wh, day, NIGHTLY)
    return wh.read("daily_hospital_metrics").filter(F.col("metric_date") == F.lit(day))


def daily_metrics_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the daily mart for every day, each stay once, by admission day."""
    wh = _fork(spark, nightly_warehouse(spark, sf_dir), "daily-backfill")
    rows = reports.daily_metrics_by_admission_day(wh.read("fact_admission"), wh.read("fact_procedure"), FIRST_DAY, LAST_DAY, NIGHTLY)
    days = [date.fromordinal(o) for o in range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)]
    replace_periods(wh, "daily_hospital_metrics", rows, days, NIGHTLY)
    # The nightly run's own day lies behind the backfilled ones and counts stays otherwise.
    return wh.read("daily_hospital_metrics").filter(F.col("metric_date").between(FIRST_DAY, LAST_DAY))


def department_performance(spark: SparkSession, sf_dir: str, month: date = date(2024, 12, 1)) -> DataFrame:
    wh = _fork(spark, nightly_warehouse(spark, sf_dir), "dept")
    refresh_department_performance(wh, month, NIGHTLY)
    return wh.read("department_performance").filter(F.col("metric_month") == F.lit(validate_month(month)))


def _months(first: date, last: date) -> list[date]:
    out, m = [], date(first.year, first.month, 1)
    while m <= last:
        out.append(m)
        m = date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def _backfilled_departments(spark: SparkSession, sf_dir: str) -> Warehouse:
    wh = _fork(spark, nightly_warehouse(spark, sf_dir), "dept-backfill")
    rows = reports.department_performance_all_months(wh.read("fact_admission"), wh.read("dim_doctor"), FIRST_DAY, LAST_DAY, NIGHTLY)
    months = _months(FIRST_DAY, LAST_DAY)
    replace_periods(wh, "department_performance", rows, months, NIGHTLY)
    # The nightly run's own month (2025-01) had no stays and was cleared; this
    # leaves exactly the backfilled months.
    return wh


def department_performance_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _backfilled_departments(spark, sf_dir).read("department_performance")


def replace_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh months of the backfilled mart: mid-month, month start, then a month without stays."""
    wh = _backfilled_departments(spark, sf_dir)
    for target in (date(2024, 12, 17), date(2024, 12, 1), date(2031, 3, 9)):
        refresh_department_performance(wh, target, NIGHTLY)
    return wh.read("department_performance")


def doctor_productivity(spark: SparkSession, sf_dir: str, month: date = date(2024, 12, 1)) -> DataFrame:
    wh = _fork(spark, nightly_warehouse(spark, sf_dir), "doctor-prod")
    rows = reports.doctor_productivity(wh.read("fact_admission"), wh.read("fact_procedure"), month, NIGHTLY)
    replace_periods(wh, "doctor_productivity", rows, [validate_month(month)], NIGHTLY)
    return wh.read("doctor_productivity")


# ----------------------------------------------------------------- history
def monthly_schedule(first: date = date(2021, 2, 1), last: date = date(2025, 1, 1), hour: int = 6) -> list[datetime]:
    return [datetime(m.year, m.month, 1, hour) for m in _months(first, last)]


def _history(spark: SparkSession, sf_dir: str, feed: str, null_safe: bool = False) -> Warehouse:
    """A dimension after all monthly runs."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, f"{feed}-history")
        table, _, _ = FEEDS[feed]
        tracked = {"patients": PATIENT_TRACKED, "doctors": DOCTOR_TRACKED}[feed]
        loads.load_history(wh, LoadControl(wh), feed, staging(spark, sf_dir).frame(table), monthly_schedule(), tracked, null_safe)
        return wh

    return _memo(spark, (f"{feed}-history", sf_dir, null_safe), build)


def load_patient_dimension_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(spark, sf_dir, "patients").read("dim_patient")


def load_patient_dimension_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(spark, sf_dir, "patients", null_safe=True).read("dim_patient")


def load_doctor_dimension_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _history(spark, sf_dir, "doctors").read("dim_doctor")


def history_load_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every monthly run of both history loads: its logged outcome, and the dimension read back as it left it."""
    parts = []
    for feed, table, key in (("patients", "dim_patient", "patient_id"), ("doctors", "dim_doctor", "doctor_id")):
        wh = _history(spark, sf_dir, feed)
        logged = wh.read("load_control").filter((F.col("table_name") == feed) & (F.col("load_status") == "SUCCESS")).select(
            "table_name", F.col("updated_date").alias("run_date"), "load_status", "records_loaded")
        parts.append(logged.join(run_counts(wh.read(table), key, monthly_schedule()), "run_date"))
    return parts[0].unionByName(parts[1]).select(
        "table_name", "run_date", "load_status", "new_ids", "new_versions", "records_loaded", "snapshot_rows", "current_rows")


def refresh_changed_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The department mart after monthly loads that each refreshed the months whose stays they touched.

    The loads are computed in one pass, so each month is written once, as the
    last run that touched it left it.
    """
    wh, st, schedule = new_warehouse(spark, "monthly-marts"), staging(spark, sf_dir), monthly_schedule()
    control = LoadControl(wh)
    for feed, tracked in (("patients", PATIENT_TRACKED), ("doctors", ())):
        loads.load_history(wh, control, feed, st.frame(FEEDS[feed][0]), schedule, tracked)
    loads.load_stay_history(wh, control, st.frame("admissions_raw"), schedule, DEFAULT_CALENDAR)
    pipeline.refresh_changed_months(wh, SEED_DATE)
    return wh.read("department_performance")


def load_doctor_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two insert-only doctor runs; the second adds only doctors first seen after the first."""
    wh = new_warehouse(spark, "doctors")
    control = LoadControl(wh)
    docs = staging(spark, sf_dir).frame("doctors_raw")
    for run in (R1, R2):
        loads.load_doctors(wh, control, docs, run)
    return wh.read("dim_doctor")


def scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The versions of the patient with the most versions (ties: smallest id)."""
    dim = load_patient_dimension_history(spark, sf_dir)
    counts = dim.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    target = counts.orderBy(F.col("n").desc(), F.col("patient_id").asc()).limit(1).select("patient_id").scalar()
    return dim.filter(F.col("patient_id") == target).orderBy("effective_start_date")


def scd2_versions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    dim = load_patient_dimension_history(spark, sf_dir)
    return scd2_versions(dim, "patient_id").select(
        "patient_id", "effective_start_date", "patient_key", "is_current", "version_number", "version_count")


def scd2_detect_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patients whose latest staged row differs from the current version, both comparisons."""
    pats = staging(spark, sf_dir).frame("patients_raw")
    wh = new_warehouse(spark, "detect")
    control = LoadControl(wh)
    loads.load_patients(wh, control, pats, R1, tracked=())
    current = current_rows(wh.read("dim_patient")).select("patient_id", *[F.col(c).alias(f"__cur_{c}") for c in PATIENT_TRACKED])
    latest = latest_per_key(pats.filter(F.col("load_timestamp") <= ts_lit(R2)), "patient_id")
    j = latest.join(current, "patient_id")
    pairs = {c: (F.col(c), F.col(f"__cur_{c}")) for c in PATIENT_TRACKED}
    out = j.select(
        "patient_id",
        changed_column_names(pairs, null_safe=False).alias("changed_columns"),
        changed_column_names(pairs, null_safe=True).alias("changed_columns_null_safe"),
    )
    return out.filter(F.col("changed_columns_null_safe") != "")


def scd2_point_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each loaded stay with the patient version current at its load and the one valid at its admission."""
    dim = load_patient_dimension_history(spark, sf_dir)
    staged = staging(spark, sf_dir).frame("admissions_raw").filter(F.col("load_timestamp") <= ts_lit(NIGHTLY))
    latest = latest_per_key(staged, "admission_id")
    doctors = nightly_warehouse(spark, sf_dir).read("dim_doctor")
    stays = loads.classify_admissions(latest, dim, doctors, DEFAULT_CALENDAR).filter(F.col("__reason").isNull()).select(
        "admission_id", "patient_id", "admission_date", F.col("patient_key").alias("load_patient_key"))
    return version_at(stays, dim, "patient_id", "admission_date", {
        "patient_key": "event_patient_key", "effective_start_date": "event_start_date",
        "state": "event_state", "insurance_provider": "event_insurance_provider",
    })


# -------------------------------------------------------------- multi-run
def two_run_warehouse(spark: SparkSession, sf_dir: str, retry_rejects: bool = False) -> Warehouse:
    """Patients (type 2), doctors (insert-only), admissions and procedures loaded at R1, then R2."""

    def build() -> Warehouse:
        wh = new_warehouse(spark, "two-runs")
        control = LoadControl(wh)
        st = staging(spark, sf_dir)
        for run in (R1, R2):
            loads.load_patients(wh, control, st.frame("patients_raw"), run)
            loads.load_doctors(wh, control, st.frame("doctors_raw"), run)
            loads.load_admissions(wh, control, st.frame("admissions_raw"), run, DEFAULT_CALENDAR, retry_rejects=retry_rejects)
            loads.load_procedures(wh, control, st.frame("procedures_raw"), run, DEFAULT_CALENDAR, retry_rejects=retry_rejects)
        return wh

    return _memo(spark, ("two-runs", sf_dir, retry_rejects), build)


def incremental_admission_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return two_run_warehouse(spark, sf_dir).read("fact_admission")


def incremental_procedure_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return two_run_warehouse(spark, sf_dir).read("fact_procedure")


def withdraw_delivery(spark: SparkSession, sf_dir: str, first: datetime = datetime(2024, 3, 1), until: datetime = datetime(2024, 4, 1)) -> DataFrame:
    """Take one month of deliveries back out of the nightly warehouse: every id that this affects."""
    root = scratch_path(spark, "withdrawn")
    return withdraw_deliveries(nightly_warehouse(spark, sf_dir), staging(spark, sf_dir), first, until, root, AS_OF).effects


def run_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the second of two incremental runs changed, after its changed rows were written for each table."""
    return publish_changes(two_run_warehouse(spark, sf_dir), R1, scratch_path(spark, "changes"))


def retry_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of the stays and procedures that the first run rejected once the second has tried them again."""
    wh = two_run_warehouse(spark, sf_dir, retry_rejects=True)
    return reports.retried_rejects(wh.read("admission_rejects"), "admissions", "admission_id", R1, R2).unionByName(
        reports.retried_rejects(wh.read("procedure_rejects"), "procedures", "procedure_id", R1, R2))


def replay_without_changes(spark: SparkSession, sf_dir: str, second: datetime = datetime(2025, 1, 2, 6, 0, 0)) -> DataFrame:
    """Run the nightly job twice on unchanged staging and compare the four tables."""
    first_state = nightly_warehouse(spark, sf_dir)
    wh = _fork(spark, first_state, "replay")
    run_full_etl(wh, staging(spark, sf_dir), second)
    frames = []
    for t in ("dim_patient", "dim_doctor", "fact_admission", "fact_procedure"):
        before, after = first_state.read(t), wh.read(t)
        changed = rows_beyond(before, after)
        frames.append(
            before.agg(F.count(F.lit(1)).alias("rows_before")).select(F.lit(t).alias("table_name"), "rows_before")
            .join(after.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(t)), "table_name")
            .join(changed.agg(F.count(F.lit(1)).alias("rows_changed")).withColumn("table_name", F.lit(t)), "table_name")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("rows_before").cast("long"), F.col("rows_after").cast("long"), F.col("rows_changed").cast("long"))


def strict_quality_gate_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nightly job with fail_on_quality: the audit rows it appends."""
    from wardwise.plans.pipeline import QualityGateError

    wh = new_warehouse(spark, "strict")
    try:
        run_full_etl(wh, staging(spark, sf_dir), NIGHTLY, fail_on_quality=True)
    except QualityGateError:
        pass
    audit = wh.read("data_quality_audit").orderBy("audit_id").drop("audit_id")
    return audit.withColumn("record_count", F.col("record_count").cast("int"))


def clean_zone_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nightly job over cleaned feeds: every stay it loads."""
    zone, _ = write_clean_zone(staging(spark, sf_dir), scratch_path(spark, "clean-zone"), NIGHTLY)
    wh = new_warehouse(spark, "clean-run")
    run_full_etl(wh, zone, NIGHTLY)
    return reports.treated_stays(wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_patient"), wh.read("dim_doctor"))


def enforced_rules_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nightly job with the declared column rules enforced: the staged rows it takes out, and why."""
    wh = new_warehouse(spark, "enforced")
    run_full_etl(wh, staging(spark, sf_dir), NIGHTLY, loaders=default_loaders(enforce_rules=True))
    return wh.read("quarantine").select(
        "table_name", F.col("business_key").alias("record_id"), "load_timestamp", "source_file", F.col("reason").alias("violations"))


# --------------------------------------------------------------- streaming
def _stream_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Both dimensions loaded at the nightly time, then both fact streams run."""
    from wardwise.plans.schemas import ADMISSIONS_RAW, PROCEDURES_RAW
    from wardwise.streaming.fact_streams import AdmissionStreamSink, ProcedureStreamSink, run_stream

    def build() -> Warehouse:
        wh = new_warehouse(spark, "streams")
        control = LoadControl(wh)
        st = staging(spark, sf_dir)
        loads.load_patients(wh, control, st.frame("patients_raw"), NIGHTLY)
        loads.load_doctors(wh, control, st.frame("doctors_raw"), NIGHTLY)
        base = sf_dir.rstrip("/")
        # A one-file glob: a file stream source reads folders or patterns.
        run_stream(spark, f"{base}/admissions_raw.parque[t]", ADMISSIONS_RAW, AdmissionStreamSink(wh, DEFAULT_CALENDAR), f"{wh.root}/_checkpoints/admissions")
        run_stream(spark, f"{base}/procedures_raw.parque[t]", PROCEDURES_RAW, ProcedureStreamSink(wh, DEFAULT_CALENDAR), f"{wh.root}/_checkpoints/procedures")
        return wh

    return _memo(spark, ("streams", sf_dir), build)


def stream_admission_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stream_warehouse(spark, sf_dir).read("fact_admission")


def stream_procedure_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stream_warehouse(spark, sf_dir).read("fact_procedure")


def stream_stay_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A bill per stay after the procedure feed, then the admission feed, has run as a stream."""
    from wardwise.streaming.fact_streams import run_stream
    from wardwise.streaming.stay_bills import procedure_sink, stay_bills, stay_sink

    wh, base = new_warehouse(spark, "bills"), sf_dir.rstrip("/")
    for feed, sink in (("procedures", procedure_sink(wh)), ("admissions", stay_sink(wh))):
        table, _, schema = FEEDS[feed]
        run_stream(spark, f"{base}/{table}.parque[t]", schema, sink, f"{wh.root}/_checkpoints/{feed}")
    return stay_bills(wh)
