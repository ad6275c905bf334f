"""Report plans stay in the JVM: no Python UDF, no Cartesian product, filters reach the scan."""

import pytest

from helpers import data_dir
from wardwise.operators.keys import assign_keys
from wardwise.plans import jobs, loads, pipeline
from wardwise.plans.control import LoadControl
from wardwise.plans.schemas import ADMISSIONS_RAW, DIM_DOCTOR, DIM_PATIENT, FACT_ADMISSION, FEEDS, PROCEDURES_RAW

REPORTS = [
    "department_revenue", "department_revenue_corrected", "top_procedures", "patient_demographics",
    "patient_demographics_corrected", "occupancy_trends", "occupancy_trends_corrected", "admission_star",
    "room_occupancy", "revenue_jumps", "value_outliers_approx", "reconcile_layers", "duplicate_check",
    "referential_check", "contract_check",
]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_is_jvm_only(spark, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_trailing_window_reaches_the_fact_scan(spark, capsys):
    plan = plan_text(jobs.top_procedures(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(procedure_date_key,20240702)" in plan


def test_date_filter_reaches_the_stay_fact_after_two_loads(spark, capsys):
    wh = jobs.two_run_warehouse(spark, data_dir("sf0.001"))
    assert len(wh.table_commits("fact_admission")) > 1
    stays = wh.read("fact_admission").filter("admission_date_key >= 20240702").select("admission_id")
    assert "GreaterThanOrEqual(admission_date_key,20240702)" in plan_text(stays, capsys)


def test_daily_backfill_has_one_row_per_day(spark):
    rows = jobs.daily_metrics_corrected(spark, data_dir("sf0.001"))
    assert rows.count() == rows.select("metric_date").distinct().count() == 1461


def test_reports_are_readable_by_name(spark):
    sizes = {r.view_name: r.record_count for r in jobs.report_views(spark, data_dir("sf0.001")).collect()}
    assert len(sizes) == 6 and sizes["v_load_status"] == 4
    assert sizes["v_department_revenue"] == jobs.department_revenue(spark, data_dir("sf0.001")).count() > 0
    assert spark.table("v_top_procedures").columns == jobs.top_procedures(spark, data_dir("sf0.001")).columns


def test_rows_are_sorted_for_their_keys_without_staged_columns(spark, monkeypatch):
    sorted_columns = []

    def noted(rows, *args):
        sorted_columns.append(set(rows.columns))
        return assign_keys(rows, *args)

    monkeypatch.setattr(loads, "assign_keys", noted)
    wh = jobs.new_warehouse(spark, "narrow")
    pipeline.run_full_etl(wh, jobs.staging(spark, data_dir("sf0.001")), jobs.NIGHTLY)
    assert len(sorted_columns) == 2
    assert not any(columns & {"source_file", "load_timestamp", "patient_id", "performing_doctor_id"} for columns in sorted_columns)


def test_only_ids_and_keys_are_sorted_for_new_fact_keys(spark, monkeypatch):
    """Whole staged rows stay where they were dealt for the choice of the latest."""
    sorted_columns = []

    def noted(rows, *args):
        sorted_columns.append(set(rows.columns))
        return assign_keys(rows, *args)

    monkeypatch.setattr(loads, "assign_keys", noted)
    wh = jobs.new_warehouse(spark, "verdicts")
    staged, control = jobs.staging(spark, data_dir("sf0.001")), LoadControl(wh)
    for feed in FEEDS:
        pipeline.default_loaders()[feed](wh, control, staged, jobs.NIGHTLY, pipeline.DEFAULT_CALENDAR)
    assert sorted_columns == [
        {"admission_id", "patient_key", "doctor_key"}, {"procedure_id", "admission_key", "performing_doctor_key"}]


def test_merged_stays_shuffle_only_the_columns_read(spark, capsys):
    wh = jobs.two_run_warehouse(spark, data_dir("sf0.001"))
    assert len(wh.table_commits("fact_admission")) == 2
    columns = ["admission_id", "admission_key"]
    some = wh.read_columns("fact_admission", columns)
    assert sorted(some.collect()) == sorted(wh.read("fact_admission").select(columns).collect())
    some.explain()
    assert "diagnosis_description" not in capsys.readouterr().out


def test_facts_leave_the_doctors_id_behind_before_larger_joins(spark, capsys):
    """The plan lists the last join first."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in (
        ("stays", ADMISSIONS_RAW), ("procedures", PROCEDURES_RAW), ("patients", DIM_PATIENT), ("doctors", DIM_DOCTOR), ("fact", FACT_ADMISSION))}
    stays = loads.classify_admissions(empty["stays"], empty["patients"], empty["doctors"], pipeline.DEFAULT_CALENDAR)
    procedures = loads.classify_procedures(empty["procedures"], empty["fact"], empty["doctors"], pipeline.DEFAULT_CALENDAR)
    for judged, larger, doctor in ((stays, "patient_id", "doctor_id"), (procedures, "admission_id", "performing_doctor_id")):
        judged.explain(mode="extended")
        analyzed = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized")[0]
        joins = [line for line in analyzed.splitlines() if "Join LeftOuter" in line]
        assert f"({larger}#" in joins[0] and f"({doctor}#" in joins[1]
