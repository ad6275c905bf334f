"""The one-pass history backfill equals one merge per run."""

from datetime import datetime

import pytest

from helpers import data_dir
from wardwise.operators.scd2 import scd2_backfill
from wardwise.plans import loads
from wardwise.plans.control import LoadControl
from wardwise.plans.pipeline import open_warehouse
from wardwise.plans.schemas import PATIENT_ATTRS, PATIENT_TRACKED
from wardwise.session import scratch_path
from wardwise.sources.staging import Staging

RUNS = [datetime(2021, 7, 1, 6), datetime(2022, 7, 1, 6), datetime(2023, 7, 1, 6), datetime(2025, 1, 1, 6)]


@pytest.mark.parametrize("null_safe", [False, True])
def test_backfill_equals_merge_per_run(spark, null_safe):
    feed = Staging.from_folder(spark, data_dir("odd")).frame("patients_raw")
    wh = open_warehouse(spark, scratch_path(spark, "merge-runs"))
    control = LoadControl(wh)
    for run in RUNS:
        loads.load_patients(wh, control, feed, run, null_safe=null_safe)
    merged = wh.read("dim_patient")
    backfilled = scd2_backfill(feed, "patient_id", "patient_key", PATIENT_ATTRS, PATIENT_TRACKED, RUNS, null_safe=null_safe)
    assert sorted(backfilled.collect()) == sorted(merged.select(*backfilled.columns).collect())


def test_history_laws(spark):
    from wardwise.plans import jobs

    dim = jobs.load_patient_dimension_null_safe(spark, data_dir("sf0.001"))
    rows = sorted(dim.collect(), key=lambda r: (r.patient_id, r.effective_start_date))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.patient_id, []).append(r)
    keys = [r.patient_key for r in rows]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    for versions in by_id.values():
        assert [v.is_current for v in versions] == [False] * (len(versions) - 1) + [True]
        for a, b in zip(versions, versions[1:]):
            assert (b.effective_start_date - a.effective_end_date).total_seconds() == 1


def test_compaction_keeps_the_upsert_state(spark):
    from datetime import timedelta

    from golden import CAL, RUN_1, run_two_rows, staging
    from wardwise.plans.pipeline import compact_if_needed, run_full_etl

    wh = open_warehouse(spark, scratch_path(spark, "compact"))
    run_full_etl(wh, staging(spark, run_two_rows()), RUN_1, calendar=CAL)
    run_full_etl(wh, staging(spark, run_two_rows()), RUN_1 + timedelta(days=1), calendar=CAL)
    before = sorted(wh.read("fact_admission").collect())
    assert compact_if_needed(wh, "fact_admission", RUN_1, limit=1)
    assert sorted(wh.read("fact_admission").collect()) == before


def test_each_run_is_logged_and_can_be_read_back(spark):
    """The dimension as of each run equals what one merge per run leaves."""
    from wardwise.operators.scd2 import as_of_run

    feed = Staging.from_folder(spark, data_dir("odd")).frame("patients_raw")
    merged, loaded = (open_warehouse(spark, scratch_path(spark, label)) for label in ("merged", "loaded"))
    counts = loads.load_history(loaded, LoadControl(loaded), "patients", feed, RUNS, PATIENT_TRACKED).collect()
    control, columns = LoadControl(merged), loaded.read("dim_patient").columns
    for run, count in zip(RUNS, counts, strict=True):
        result = loads.load_patients(merged, control, feed, run)
        state = merged.read("dim_patient").select(columns)
        assert sorted(as_of_run(loaded.read("dim_patient"), run).collect()) == sorted(state.collect())
        assert (count.run_date, count.new_ids, count.new_versions) == (run, result.inserted, result.records_loaded - result.inserted)
        assert (count.snapshot_rows, count.current_rows) == (state.count(), state.filter("is_current").count())
    logged = loaded.read("load_control").filter("table_name = 'patients'").orderBy("log_seq").collect()[1:]
    assert [(r.load_status, r.updated_date, r.records_loaded) for r in logged] == [
        row for c in counts for row in (("RUNNING", c.run_date, None), ("SUCCESS", c.run_date, c.new_ids + c.new_versions))]
    assert LoadControl(loaded).watermark("patients") == RUNS[-1]


def test_history_runs_in_the_jvm(spark, capsys):
    feed = Staging.from_folder(spark, data_dir("odd")).frame("patients_raw")
    from wardwise.operators.scd2 import opened_versions, run_of
    from pyspark.sql import functions as F

    opened_versions(feed.withColumn("__run_at", run_of(F.col("load_timestamp"), RUNS)), "patient_id", PATIENT_TRACKED, False).explain()
    plan = capsys.readouterr().out
    assert "InPandas" not in plan and "Python" not in plan
