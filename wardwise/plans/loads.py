"""The four feed loads of the hospital warehouse.

Every load follows one outline: read the feed's watermark, log RUNNING, take
the staged rows in ``(watermark, load_ts]``, keep the latest row per business
key, compute the changed rows as one plan, write them to a new run folder, then
commit them together with the SUCCESS row that moves the watermark.  An empty
slice writes nothing and logs SUCCESS with 0.  An error logs FAILED and
re-raises; the table and the watermark stay as they were, also when the load is
killed.  With ``enforce_rules`` rows that break a declared column rule are
quarantined first and the load sees only the others.  With ``retry_rejects`` a fact
load also takes the rows of ids that earlier runs rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwise.functions.dates import date_key, days_crossed, time_key, ts_lit
from wardwise.operators.calendar import Calendar
from wardwise.operators.dedupe import latest_per_key, null_key_rows
from wardwise.operators.keys import assign_keys, max_key, rank_rows
from wardwise.operators.quality import broken_columns
from wardwise.operators.scd2 import current_rows, run_counts, run_of, scd2_backfill, scd2_merge, version_at
from wardwise.plans.control import SEED_DATE, LoadControl
from wardwise.plans.schemas import (
    ADMISSIONS_RAW, DOCTOR_ATTRS, DOCTOR_TRACKED, FEEDS, PATIENT_ATTRS, PATIENT_TRACKED, PROCEDURES_RAW, WIDTHS,
)
from wardwise.sources.warehouse import Warehouse


@dataclass
class FeedLoad:
    table_name: str
    load_status: str
    inserted: int
    updated: int
    last_successful_load: datetime

    @property
    def records_loaded(self) -> int:
        return self.inserted + self.updated


def staged_slice(staged: DataFrame, after: datetime, upto: datetime) -> DataFrame:
    """Rows staged after the watermark and up to the load time."""
    ts = F.col("load_timestamp")
    return staged.filter((ts > ts_lit(after)) & (ts <= ts_lit(upto)))


def quarantine_rows(rows: DataFrame, table: str, key: str, reason: Column, load_ts: datetime) -> DataFrame:
    """Rows with a reason, kept with all their staged values as JSON so that they can be repaired."""
    return rows.filter(reason.isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("business_key"),
        "load_timestamp",
        "source_file",
        reason.alias("reason"),
        ts_lit(load_ts).alias("run_at"),
        F.to_json(F.struct(*rows.columns)).alias("staged_values"),
    )


def _run_load(control: LoadControl, feed: str, staged: DataFrame, load_ts: datetime, enforce_rules: bool, body, retry_rejects: bool = False) -> FeedLoad:
    """Load one feed; ``body`` takes its new rows and a run, and returns (inserted, updated, written folders)."""
    wh = control.wh
    table, key, _ = FEEDS[feed]
    control.mark(feed, "RUNNING", load_ts)
    try:
        rows = staged_slice(staged, control.watermark(feed), load_ts)
        empty = rows.isEmpty()
        if retry_rejects:
            earlier = staged_slice(staged, SEED_DATE, control.watermark(feed))
            rows = rows.unionByName(earlier.join(open_reject_ids(wh, feed), key, "left_semi").select(rows.columns))
            empty = empty and rows.isEmpty()
        if empty:
            inserted, updated = 0, 0
            control.mark(feed, "SUCCESS", load_ts, 0)
        else:
            run, held = wh.new_run(), {}
            reason = None
            if enforce_rules:
                reason = broken_columns(rows.columns, WIDTHS[table], [key])
            elif feed in ("patients", "doctors"):  # the facts list such rows among their rejects
                reason = F.when(F.col(key).isNull(), "null_key")
            if reason is not None:
                held["quarantine"] = wh.stage("quarantine", quarantine_rows(rows, table, key, reason, load_ts), run)
                rows = rows.filter(reason.isNull())
            inserted, updated, written = body(rows, run)
            control.publish(run, held | written, feed, load_ts, inserted + updated)
    except Exception:
        control.mark(feed, "FAILED", load_ts)
        raise
    return FeedLoad(feed, "SUCCESS", inserted, updated, load_ts)


REJECTS = {
    "admissions": ("fact_admission", "admission_rejects", "admission_id"),
    "procedures": ("fact_procedure", "procedure_rejects", "procedure_id"),
}


def open_rejects(wh: Warehouse, feed: str) -> DataFrame:
    """The last rejection of every stay or procedure id that has not reached its fact since."""
    fact, rejects, key = REJECTS[feed]
    return latest_per_key(wh.read(rejects), key, order_by="run_at").join(wh.read(fact).select(key), key, "left_anti")


def open_reject_ids(wh: Warehouse, feed: str) -> DataFrame:
    """The ids of :func:`open_rejects`, once for each rejection, read without the staged values."""
    fact, rejects, key = REJECTS[feed]
    return wh.read(rejects).select(key).filter(F.col(key).isNotNull()).join(wh.read_columns(fact, [key]), key, "left_anti")


DIMENSIONS = {
    "patients": ("dim_patient", "patient_id", "patient_key", PATIENT_ATTRS),
    "doctors": ("dim_doctor", "doctor_id", "doctor_key", DOCTOR_ATTRS),
}


def load_history(wh: Warehouse, control: LoadControl, feed: str, staged: DataFrame, schedule: Sequence[datetime], tracked: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Load a dimension as a schedule of past runs would have, and log each of them.

    All versions are written once; :func:`as_of_run` reads the dimension as any
    of the runs left it.  The load-control log gets every run's RUNNING and SUCCESS
    row with its count, published together with the versions.  Returns a row per
    run: run_date, new_ids, new_versions, snapshot_rows and current_rows.
    """
    table, bk, sk, attrs = DIMENSIONS[feed]
    versions = scd2_backfill(staged, bk, sk, attrs, tracked, schedule, null_safe)
    run = wh.new_run()
    path = wh.stage(table, versions, run)
    counts = run_counts(wh.spark.read.schema(wh.specs[table].schema).parquet(path), bk, schedule)
    rows = sorted(counts.collect())  # one for each run
    control.publish_runs(run, {table: path}, feed, [(r.run_date, r.new_ids + r.new_versions) for r in rows])
    return wh.spark.createDataFrame(rows, counts.schema)


def load_dimension(
    wh: Warehouse,
    control: LoadControl,
    feed: str,
    staged: DataFrame,
    load_ts: datetime,
    tracked: list[str] | None,
    null_safe: bool = False,
    enforce_rules: bool = False,
) -> FeedLoad:
    """Type 2 load of the patient or doctor dimension from its staged feed.

    With ``tracked`` empty the load only adds unseen keys (the doctor load's
    default).  A run that changes nothing commits no new snapshot.
    """
    table, bk, sk, attrs = DIMENSIONS[feed]

    def body(rows: DataFrame, run: int) -> tuple[int, int, dict[str, str]]:
        # The merge reads the latest rows for each count and write.
        latest = latest_per_key(rows, bk).select(bk, *attrs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = scd2_merge(wh.read(table), latest, bk, sk, attrs, tracked or [], load_ts, null_safe)
            written = {table: wh.stage(table, result.snapshot, run)} if result.records_loaded else {}
        finally:
            latest.unpersist()
        return result.inserted, result.versioned, written

    return _run_load(control, feed, staged, load_ts, enforce_rules, body)


def load_patients(wh, control, staged, load_ts, null_safe=False, tracked=PATIENT_TRACKED, enforce_rules=False) -> FeedLoad:
    return load_dimension(wh, control, "patients", staged, load_ts, list(tracked), null_safe, enforce_rules)


def load_doctors(wh, control, staged, load_ts, history=False, null_safe=False, enforce_rules=False) -> FeedLoad:
    return load_dimension(wh, control, "doctors", staged, load_ts, DOCTOR_TRACKED if history else [], null_safe, enforce_rules)


def _discharge_values(rows: DataFrame) -> list:
    dis = F.col("discharge_date")
    return [
        F.when(dis.isNotNull(), date_key(dis)).alias("discharge_date_key"),
        F.when(dis.isNotNull(), time_key(dis)).alias("discharge_time_key"),
        F.when(dis.isNotNull(), days_crossed("admission_date", dis)).cast("int").alias("length_of_stay_days"),
        F.col("treatment_cost"),
        F.col("insurance_claim_amount"),
    ]


def classify_admissions(latest: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame, calendar: Calendar) -> DataFrame:
    """Resolve current patient and doctor keys and give the first failing reason.

    Reasons, in order: unknown_patient, unknown_doctor, bad_admission_date,
    bad_discharge_date; NULL for a stay that loads.  Dimensions are joined
    without a hint: Spark broadcasts them when their measured size allows.
    """
    pats = current_rows(dim_patient).select(F.col("patient_id").alias("__pid"), "patient_key")
    docs = current_rows(dim_doctor).select(F.col("doctor_id").alias("__did"), "doctor_key")
    dis = F.col("discharge_date")
    bad_date = F.when(~calendar.contains(date_key("admission_date")), "bad_admission_date").when(
        dis.isNotNull() & ~calendar.contains(date_key(dis)), "bad_discharge_date"
    )
    # Dates are judged before the joins: who needs only keys and reasons then moves no dates.
    # Doctors, the smallest table, come first: further joins move a key in place of the doctor's id.
    dated = latest.withColumn("__bad_date", bad_date)
    joined = dated.join(docs, F.col("doctor_id") == F.col("__did"), "left").join(pats, F.col("patient_id") == F.col("__pid"), "left")
    reason = (
        F.when(F.col("patient_key").isNull(), "unknown_patient")
        .when(F.col("doctor_key").isNull(), "unknown_doctor")
        .otherwise(F.col("__bad_date"))
    )
    return joined.withColumn("__reason", reason).drop("__pid", "__did", "__bad_date")


def admission_fact_rows(keyed: DataFrame, load_ts: datetime) -> DataFrame:
    ts = ts_lit(load_ts)
    return keyed.select(
        "admission_key", "admission_id", "patient_key", "doctor_key",
        date_key("admission_date").alias("admission_date_key"),
        time_key("admission_date").alias("admission_time_key"),
        *_discharge_values(keyed)[:3],
        "room_number", "admission_type", "diagnosis_code", "diagnosis_description",
        "treatment_cost", "insurance_claim_amount",
        ts.alias("created_date"), ts.alias("updated_date"),
    ).select(
        "admission_key", "admission_id", "patient_key", "doctor_key", "admission_date_key", "admission_time_key",
        "discharge_date_key", "discharge_time_key", "room_number", "admission_type", "diagnosis_code",
        "diagnosis_description", "treatment_cost", "insurance_claim_amount", "length_of_stay_days",
        "created_date", "updated_date",
    )


def apply_restaged(fact: DataFrame, restaged: DataFrame, load_ts: datetime) -> DataFrame:
    """Fact rows of restaged stays with the restaged discharge, stay length and amounts.

    NULL overwrites; every other column keeps its loaded value.
    """
    names = ["discharge_date_key", "discharge_time_key", "length_of_stay_days", "treatment_cost", "insurance_claim_amount"]
    values = F.struct(*_discharge_values(restaged)).alias("__new")
    changed = {c: F.col(f"__new.{c}").alias(c) for c in names} | {"updated_date": ts_lit(load_ts).alias("updated_date")}
    return fact.join(restaged.select("admission_id", values), "admission_id").select(*[changed.get(c, F.col(c)) for c in fact.columns])


def staged_values(feed: StructType) -> Column:
    """A row's values as they were staged, as JSON."""
    return F.to_json(F.struct(*feed.names)).alias("staged_values")


def admission_reject_rows(rows: DataFrame, reason: F.Column, load_ts: datetime) -> DataFrame:
    return rows.select("admission_id", "patient_id", "doctor_id", "load_timestamp", "source_file",
                       reason.alias("reason"), ts_lit(load_ts).alias("run_at"),
                       staged_values(ADMISSIONS_RAW))


def keyed_and_rejected(latest: DataFrame, verdicts: DataFrame, key: str, surrogate: str, after: int) -> tuple[DataFrame, DataFrame, int]:
    """Staged rows that load, numbered in key order after ``after``; rejected rows with their reason; how many load.

    ``latest`` is persisted as it was dealt by its key.  Only the verdicts, which
    hold ids, surrogate keys and a reason, are sorted and sent back to it, so a
    load shuffles its whole rows no more than once.
    """
    passing, inserted = assign_keys(verdicts.filter(F.col("__reason").isNull()).drop("__reason"), key, surrogate, after)
    failing = verdicts.filter(F.col("__reason").isNotNull()).select(key, "__reason")
    return latest.join(passing, key), latest.join(failing, key), inserted


def known_stays(wh: Warehouse, latest: DataFrame) -> tuple[DataFrame, int]:
    """The loaded rows of a slice's stays, kept for its load, and the largest key in use.

    Both come from one pass over the fact; the key is observed on the way.
    """
    fact = wh.read("fact_admission")
    if not wh.table_commits("fact_admission"):
        return fact, 0
    keys = Observation()
    seen = fact.observe(keys, F.max("admission_key").alias("largest"))
    known = seen.join(latest.select("admission_id"), "admission_id", "left_semi").select(fact.columns).persist(StorageLevel.MEMORY_AND_DISK)
    known.count()
    return known, keys.get["largest"] or 0


def load_admissions(
    wh: Warehouse, control: LoadControl, staged: DataFrame, load_ts: datetime, calendar: Calendar,
    enforce_rules: bool = False, retry_rejects: bool = False,
) -> FeedLoad:
    """Accumulating-snapshot upsert of the admission fact.

    New stays insert when their patient, doctor and dates resolve; every stay
    in the slice that is in the fact afterwards, the new ones included, takes
    the staged discharge keys, stay length and amounts.  So ``updated`` counts
    each inserted stay again, as the load it reproduces does.
    """

    def body(rows: DataFrame, run: int) -> tuple[int, int, dict[str, str]]:
        latest = latest_per_key(rows, "admission_id").persist(StorageLevel.MEMORY_AND_DISK)
        known, largest = known_stays(wh, latest)
        new = latest.join(known.select("admission_id"), "admission_id", "left_anti").select(latest.columns)
        classified = classify_admissions(new, wh.read("dim_patient"), wh.read("dim_doctor"), calendar)
        verdicts = classified.select("admission_id", "patient_key", "doctor_key", "__reason").persist(StorageLevel.MEMORY_AND_DISK)
        written = Observation()
        try:
            keyed, rejected, inserted = keyed_and_rejected(latest, verdicts, "admission_id", "admission_key", largest)
            updates = apply_restaged(known, latest, load_ts)
            delta = admission_fact_rows(keyed, load_ts).unionByName(updates)
            rejects = admission_reject_rows(null_key_rows(rows, "admission_id"), F.lit("null_key"), load_ts).unionByName(
                admission_reject_rows(rejected, F.col("__reason"), load_ts)
            )
            paths = {
                "fact_admission": wh.stage("fact_admission", delta.observe(written, F.count(F.lit(1)).alias("n")), run),
                "admission_rejects": wh.stage("admission_rejects", rejects, run),
            }
            restaged_count = written.get["n"] - inserted
        finally:
            for frame in (latest, known, verdicts):
                frame.unpersist()
        return inserted, inserted + restaged_count, paths

    return _run_load(control, "admissions", staged, load_ts, enforce_rules, body, retry_rejects)


def stay_history(staged: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame, schedule: Sequence[datetime], calendar: Calendar) -> DataFrame:
    """The admission fact after a schedule of incremental loads, computed in one pass.

    Equals :func:`load_admissions` once per scheduled run: a stay enters with
    the first run whose latest row of it resolves, to the patient and doctor
    versions of that run, and takes its discharge and amounts from the last run
    that saw it.  ``runs`` lists the runs that inserted or updated it.  The
    dimensions must hold their history over the same schedule.
    """
    placed = staged.withColumn("run_at", run_of(F.col("load_timestamp"), schedule)).filter(F.col("run_at").isNotNull())
    rows = latest_per_key(placed, ["admission_id", "run_at"])
    rows = version_at(rows, dim_patient, "patient_id", "run_at", {"patient_key": "patient_key"})
    rows = version_at(rows, dim_doctor, "doctor_id", "run_at", {"doctor_key": "doctor_key"})
    dis = F.col("discharge_date")
    loads = F.col("patient_key").isNotNull() & F.col("doctor_key").isNotNull() & calendar.contains(date_key("admission_date"))
    loads = loads & (dis.isNull() | calendar.contains(date_key(dis)))
    fixed = ["patient_key", "doctor_key", "room_number", "admission_type", "diagnosis_code", "diagnosis_description"]
    renewed = ["admission_date", "discharge_date", "treatment_cost", "insurance_claim_amount"]
    stays = rows.groupBy("admission_id").agg(
        F.min(F.when(loads, F.struct("run_at", "admission_date", *fixed))).alias("first"),
        F.max(F.struct("run_at", *renewed)).alias("last"),
        F.collect_list("run_at").alias("seen"),
    ).filter(F.col("first").isNotNull())
    stays = stays.select(
        "admission_id", F.col("first.run_at").alias("created_date"), F.col("last.run_at").alias("updated_date"),
        date_key("first.admission_date").alias("admission_date_key"), time_key("first.admission_date").alias("admission_time_key"),
        *[f"first.{c}" for c in fixed], *[f"last.{c}" for c in renewed],
        F.filter("seen", lambda run: run >= F.col("first.run_at")).alias("runs"),
    )
    keyed, _ = rank_rows(stays, ["created_date", "admission_id"], "admission_key")
    return keyed.select("*", *_discharge_values(keyed)[:3]).drop("admission_date", "discharge_date")


def load_stay_history(
    wh: Warehouse, control: LoadControl, staged: DataFrame, schedule: Sequence[datetime], calendar: Calendar,
) -> None:
    """Fill an empty admission fact as a schedule of past runs would have, and log each run with its count.

    Rejected rows are not listed; a run counts each stay it inserts twice, as :func:`load_admissions` does.
    """
    if wh.table_commits("fact_admission"):
        raise ValueError("fact_admission already holds stays")
    stays = stay_history(staged, wh.read("dim_patient"), wh.read("dim_doctor"), schedule, calendar)
    run = wh.new_run()
    path = wh.stage("fact_admission", stays, run)
    seen = stays.select("created_date", F.explode("runs").alias("run_at")).groupBy("run_at")
    counted = dict(seen.agg(F.count(F.lit(1)) + F.count_if(F.col("created_date") == F.col("run_at"))).collect())  # one for each run
    control.publish_runs(run, {"fact_admission": path}, "admissions", [(at, counted.get(at, 0)) for at in schedule])


def classify_procedures(
    latest: DataFrame, fact_admission: DataFrame, dim_doctor: DataFrame, calendar: Calendar, stay_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Resolve the parent stay and current performing doctor; first failing reason.

    Reasons, in order: unknown_admission, unknown_doctor, bad_procedure_date.
    ``stay_cols`` are further columns of the stay to carry along.
    """
    stays = fact_admission.select(F.col("admission_id").alias("__aid"), "admission_key", *stay_cols)
    docs = current_rows(dim_doctor).select(F.col("doctor_id").alias("__did"), F.col("doctor_key").alias("performing_doctor_key"))
    dated = latest.withColumn("__bad_date", F.when(~calendar.contains(date_key("procedure_date")), "bad_procedure_date"))
    joined = dated.join(docs, F.col("performing_doctor_id") == F.col("__did"), "left").join(stays, F.col("admission_id") == F.col("__aid"), "left")
    reason = (
        F.when(F.col("admission_key").isNull(), "unknown_admission")
        .when(F.col("performing_doctor_key").isNull(), "unknown_doctor")
        .otherwise(F.col("__bad_date"))
    )
    return joined.withColumn("__reason", reason).drop("__aid", "__did", "__bad_date")


def procedure_fact_rows(keyed: DataFrame, load_ts: datetime) -> DataFrame:
    return keyed.select(
        "procedure_key", "procedure_id", "admission_key",
        date_key("procedure_date").alias("procedure_date_key"),
        time_key("procedure_date").alias("procedure_time_key"),
        "performing_doctor_key", "procedure_code", "procedure_name", "duration_minutes", "cost",
        ts_lit(load_ts).alias("created_date"),
    )


def procedure_reject_rows(rows: DataFrame, reason: F.Column, load_ts: datetime) -> DataFrame:
    return rows.select("procedure_id", "admission_id", "performing_doctor_id", "load_timestamp", "source_file",
                       reason.alias("reason"), ts_lit(load_ts).alias("run_at"),
                       staged_values(PROCEDURES_RAW))


def load_procedures(
    wh: Warehouse, control: LoadControl, staged: DataFrame, load_ts: datetime, calendar: Calendar,
    enforce_rules: bool = False, retry_rejects: bool = False,
) -> FeedLoad:
    """Insert-only load of the procedure fact; a procedure already loaded is skipped."""

    def body(rows: DataFrame, run: int) -> tuple[int, int, dict[str, str]]:
        latest = latest_per_key(rows, "procedure_id").persist(StorageLevel.MEMORY_AND_DISK)
        fact = wh.read("fact_procedure")
        known = fact.select(F.col("procedure_id").alias("__id"))
        new = latest.join(known, latest["procedure_id"] == known["__id"], "left_anti")
        stays = wh.read_columns("fact_admission", ["admission_id", "admission_key"])
        classified = classify_procedures(new, stays, wh.read("dim_doctor"), calendar)
        verdicts = classified.select("procedure_id", "admission_key", "performing_doctor_key", "__reason").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keyed, rejected, inserted = keyed_and_rejected(latest, verdicts, "procedure_id", "procedure_key", max_key(fact, "procedure_key"))
            rejects = procedure_reject_rows(null_key_rows(rows, "procedure_id"), F.lit("null_key"), load_ts).unionByName(
                procedure_reject_rows(rejected, F.col("__reason"), load_ts)
            )
            paths = {
                "fact_procedure": wh.stage("fact_procedure", procedure_fact_rows(keyed, load_ts), run),
                "procedure_rejects": wh.stage("procedure_rejects", rejects, run),
            }
        finally:
            latest.unpersist()
            verdicts.unpersist()
        return inserted, 0, paths

    return _run_load(control, "procedures", staged, load_ts, enforce_rules, body, retry_rejects)
