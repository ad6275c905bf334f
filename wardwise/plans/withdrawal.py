"""Taking faulty deliveries back out of a loaded warehouse, as if they had never arrived.

Only ids that the withdrawn rows can affect are worked out again: those they
name, and the stays and procedures that hang on them.  All others keep their
rows.  Parquet tables have no DELETE, so the corrected tables start anew in a
fork of the warehouse; the old one stays readable as it was.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwise.functions.dates import key_to_date, ts_lit
from wardwise.operators.calendar import Calendar
from wardwise.operators.compare import compare_states
from wardwise.operators.dedupe import latest_per_key
from wardwise.operators.keys import assign_keys, max_key
from wardwise.operators.scd2 import current_rows
from wardwise.plans import loads, pipeline
from wardwise.plans.changes import FOLLOWED, value_columns
from wardwise.plans.control import LoadControl
from wardwise.plans.schemas import FEEDS
from wardwise.sources.staging import Staging
from wardwise.sources.warehouse import Warehouse

WITHDRAWN = "withdrawn"


@dataclass
class Withdrawal:
    warehouse: Warehouse
    #: One row per affected id: table_name, record_id and effect (added, removed or changed).
    effects: DataFrame


def delivered_within(first: datetime, until: datetime) -> Column:
    ts = F.col("load_timestamp")
    return (ts >= ts_lit(first)) & (ts < ts_lit(until))


def without_withdrawn(wh: Warehouse, staging: Staging) -> Staging:
    """The feeds without the deliveries that were withdrawn from a warehouse; its later loads read these."""
    gone = wh.read("quarantine").filter(F.col("reason") == WITHDRAWN).select("table_name", "load_timestamp").distinct()

    def kept(table: str) -> DataFrame:
        return staging.frame(table).join(gone.filter(F.col("table_name") == table).select("load_timestamp"), "load_timestamp", "left_anti")

    return reduce(lambda st, table: st.with_frame(table, kept(table)), [table for table, _, _ in FEEDS.values()], staging)


def _union_ids(key: str, *frames: DataFrame) -> DataFrame:
    ids = reduce(DataFrame.unionByName, [f.select(key) for f in frames]).filter(F.col(key).isNotNull()).distinct()
    return ids.persist(StorageLevel.MEMORY_AND_DISK)


def _with_old_keys(rows: DataFrame, old: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Rows with the surrogate keys they had; ids that were not there get new ones."""
    known = rows.join(old.select(key, surrogate), key, "left").persist(StorageLevel.MEMORY_AND_DISK)
    fresh, _ = assign_keys(known.filter(F.col(surrogate).isNull()).drop(surrogate), key, surrogate, max_key(old, surrogate))
    return known.filter(F.col(surrogate).isNotNull()).unionByName(fresh)


def withdraw_deliveries(
    wh: Warehouse, staging: Staging, first: datetime, until: datetime, root: str, at: datetime, calendar: Calendar = pipeline.DEFAULT_CALENDAR,
) -> Withdrawal:
    """Withdraw all rows of the four feeds delivered from ``first`` to before ``until``.

    An id falls back to its latest remaining row or disappears; stays and
    procedures that lose what they refer to leave too, and rejected ones whose
    stay comes back enter.  Remaining ids keep their surrogate keys.  Older
    versions of a patient stay as they are unless the patient disappears.
    Withdrawn rows are kept in the quarantine with all staged values.  The
    months of affected stays that the department mart holds, and the last day
    of the daily mart, are computed again.

    The corrected warehouse is written below ``root``.
    """
    control = LoadControl(wh)
    other = replace(wh, commits=[c for c in wh.commits if c.table_name not in FOLLOWED]).fork(root)
    run, staged, held, effects = other.new_run(), {}, [], []
    remaining, withdrawn = {}, {}
    for feed, (table, key, _) in FEEDS.items():
        loaded = staging.frame(table).filter(F.col("load_timestamp") <= ts_lit(control.watermark(feed)))
        withdrawn[feed] = loaded.filter(delivered_within(first, until))
        remaining[feed] = loaded.filter(~delivered_within(first, until))
        held.append(loads.quarantine_rows(withdrawn[feed], table, key, F.lit(WITHDRAWN), at))
    staged["quarantine"] = other.stage("quarantine", reduce(DataFrame.unionByName, held), run)

    def latest(feed: str, ids: DataFrame) -> DataFrame:
        key = FEEDS[feed][1]
        return latest_per_key(remaining[feed].join(ids, key, "left_semi").select(staging.frame(FEEDS[feed][0]).columns), key)

    def rewrite(table: str, ids: DataFrame, rows: DataFrame) -> DataFrame:
        """Write a table with new rows for some ids; returns it as written."""
        key, old = FOLLOWED[table], wh.read(table)
        staged[table] = other.stage(table, old.join(ids, key, "left_anti").select(old.columns).unionByName(rows.select(old.columns)), run)
        return wh.spark.read.schema(wh.specs[table].schema).parquet(staged[table])

    def note(table: str, ids: DataFrame, before: DataFrame, after: DataFrame, references: tuple[str, ...] = ()) -> None:
        key, columns = FOLLOWED[table], [*references, *value_columns(wh, table)]
        affected = [state.join(ids, key, "left_semi") for state in (before, after)]
        effects.append(compare_states(*affected, key, columns).select(F.lit(table).alias("table_name"), "record_id", "effect"))

    old, new = {t: wh.read(t) for t in FOLLOWED}, {}
    for feed in ("patients", "doctors"):
        table, key, surrogate, attrs = loads.DIMENSIONS[feed]
        ids = _union_ids(key, withdrawn[feed])
        values = latest(feed, ids).select(key, *attrs)
        current = current_rows(old[table]).drop(*attrs).join(values, key)
        closed = old[table].filter(~F.col("is_current")).join(values.select(key), key, "left_semi")
        new[table] = rewrite(table, ids, current.select(old[table].columns).unionByName(closed.select(old[table].columns)))
        note(table, ids, current_rows(old[table]), current_rows(new[table]))

    def lost(table: str, surrogate: str) -> DataFrame:
        """Surrogate keys that a table no longer holds."""
        return old[table].select(surrogate).join(new[table].select(surrogate), surrogate, "left_anti")

    stays, procedures = old["fact_admission"], old["fact_procedure"]
    lost_doctors = lost("dim_doctor", "doctor_key")
    ids = _union_ids(
        "admission_id", withdrawn["admissions"],
        stays.join(lost("dim_patient", "patient_key"), "patient_key", "left_semi"), stays.join(lost_doctors, "doctor_key", "left_semi"))
    judged = loads.classify_admissions(latest("admissions", ids), new["dim_patient"], new["dim_doctor"], calendar).persist(StorageLevel.MEMORY_AND_DISK)
    keyed = _with_old_keys(judged.filter(F.col("__reason").isNull()), stays, "admission_id", "admission_key")
    staged["admission_rejects"] = other.stage("admission_rejects", loads.admission_reject_rows(judged.filter(F.col("__reason").isNotNull()), F.col("__reason"), at), run)
    new["fact_admission"] = rewrite("fact_admission", ids, loads.admission_fact_rows(keyed, at))
    by_ids = [
        fact.join(patients.select("patient_key", "patient_id"), "patient_key").join(doctors.select("doctor_key", "doctor_id"), "doctor_key")
        for fact, patients, doctors in ((s["fact_admission"], s["dim_patient"], s["dim_doctor"]) for s in (old, new))
    ]
    note("fact_admission", ids, *by_ids, references=("patient_id", "doctor_id"))
    months = [r[0] for r in stays.unionByName(new["fact_admission"]).join(ids, "admission_id", "left_semi").select(
        F.trunc(key_to_date("admission_date_key"), "month")).distinct().collect()]

    came_back = new["fact_admission"].select("admission_id").join(stays.select("admission_id"), "admission_id", "left_anti")
    ids = _union_ids(
        "procedure_id", withdrawn["procedures"],
        procedures.join(lost("fact_admission", "admission_key"), "admission_key", "left_semi"),
        procedures.join(lost_doctors.withColumnRenamed("doctor_key", "performing_doctor_key"), "performing_doctor_key", "left_semi"),
        wh.read("procedure_rejects").join(came_back, "admission_id", "left_semi"))
    judged = loads.classify_procedures(latest("procedures", ids), new["fact_admission"], new["dim_doctor"], calendar).persist(StorageLevel.MEMORY_AND_DISK)
    keyed = _with_old_keys(judged.filter(F.col("__reason").isNull()), procedures, "procedure_id", "procedure_key")
    staged["procedure_rejects"] = other.stage("procedure_rejects", loads.procedure_reject_rows(judged.filter(F.col("__reason").isNotNull()), F.col("__reason"), at), run)
    new["fact_procedure"] = rewrite("fact_procedure", ids, loads.procedure_fact_rows(keyed, at))
    by_ids = [
        s["fact_procedure"].join(s["fact_admission"].select("admission_key", "admission_id"), "admission_key").join(
            s["dim_doctor"].select(F.col("doctor_key").alias("performing_doctor_key"), "doctor_id"), "performing_doctor_key")
        for s in (old, new)
    ]
    note("fact_procedure", ids, *by_ids, references=("admission_id", "doctor_id"))

    other.commit(run, staged, at)
    _refresh_marts(other, months, at)
    return Withdrawal(other, reduce(DataFrame.unionByName, effects))


def _refresh_marts(wh: Warehouse, months: list[date], at: datetime) -> None:
    held = {p for c in wh.table_commits("department_performance") for p in c.periods or []}
    for month in sorted(m for m in months if m and m.isoformat() in held):
        pipeline.refresh_department_performance(wh, month, at)
    days = [p for c in wh.table_commits("daily_hospital_metrics") for p in c.periods or []]
    if days:
        pipeline.refresh_daily_metrics(wh, date.fromisoformat(max(days)), at)
