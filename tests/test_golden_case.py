"""Two nightly runs over the hand-worked hospital, checked value by value."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from golden import CAL, RUN_1, RUN_2, run_one_rows, run_two_rows, staging
from wardwise.plans import reports
from wardwise.plans.pipeline import open_warehouse, run_full_etl
from wardwise.session import scratch_path


@pytest.fixture(scope="module")
def first(spark):
    wh = open_warehouse(spark, scratch_path(spark, "golden"))
    report = run_full_etl(wh, staging(spark, run_one_rows()), RUN_1, calendar=CAL)
    return wh, report


def test_records_loaded_count_inserted_stays_twice(first):
    _, report = first
    assert {r.table_name: r.records_loaded for r in report.loads} == {"patients": 2, "doctors": 2, "admissions": 6, "procedures": 2}


def test_rejects_carry_their_reason(first):
    wh, _ = first
    assert [(r.admission_id, r.reason) for r in wh.read("admission_rejects").collect()] == [("A3", "unknown_patient")]
    assert [(r.procedure_id, r.reason) for r in wh.read("procedure_rejects").collect()] == [("X3", "unknown_admission")]


def test_time_keys_and_stay_lengths(first):
    wh, _ = first
    got = {r.admission_id: (r.admission_time_key, r.discharge_time_key, r.length_of_stay_days) for r in wh.read("fact_admission").collect()}
    assert got == {"A1": (2345, 0, 1), "A2": (800, None, None), "A4": (1030, 945, 9)}


def test_daily_metrics_repeat_stays_per_procedure(first):
    wh, _ = first
    r = wh.read("daily_hospital_metrics").first()
    assert (r.metric_date, r.total_admissions, r.total_discharges, r.current_occupancy, r.average_length_of_stay,
            r.total_revenue, r.total_procedures, r.emergency_admissions, r.elective_admissions) == (
        date(2024, 3, 10), 4, 1, 1, Decimal("3.67"), Decimal("450.00"), 2, 2, 2)


def test_department_performance_placeholders(first):
    wh, _ = first
    got = {r.department: (r.total_admissions, r.average_length_of_stay, r.total_revenue, r.patient_satisfaction_score, r.readmission_rate)
           for r in wh.read("department_performance").collect()}
    assert got == {
        "Cardiology": (2, Decimal("1.00"), Decimal("300.00"), Decimal("4.50"), Decimal("0.10")),
        "Oncology": (1, Decimal("9.00"), Decimal("50.00"), Decimal("3.80"), Decimal("0.05")),
    }


def test_department_revenue_default_and_corrected(first):
    wh, _ = first
    args = (wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_doctor"), wh.read("dim_patient"), RUN_1)
    default = {r[0]: tuple(r[1:]) for r in reports.department_revenue(*args).collect()}
    assert default["Cardiology"] == (2, 3, Decimal("400.00"), Decimal("133.333333"), Decimal("30.00"), 2)
    assert default["Oncology"] == (1, 1, Decimal("50.00"), Decimal("50.000000"), None, 0)
    fixed = {r[0]: tuple(r[1:]) for r in reports.department_revenue(*args, corrected=True).collect()}
    assert fixed["Cardiology"] == (2, 2, Decimal("300.00"), Decimal("150.000000"), Decimal("30.00"), 2)


def test_top_procedures_truncate_the_mean_duration(first):
    wh, _ = first
    r = reports.top_procedures(wh.read("fact_procedure"), RUN_1).first()
    assert (r.procedure_count, r.total_revenue, r.avg_cost, r.avg_duration_minutes, r.doctors_performing) == (
        2, Decimal("30.00"), Decimal("15.000000"), 12, 2)


def test_patient_demographics_bands(first):
    wh, _ = first
    default = {r.gender: (r.age_group, r.patient_count, r.total_admissions, r.avg_treatment_cost)
               for r in reports.patient_demographics(wh.read("dim_patient"), wh.read("fact_admission"), RUN_1).collect()}
    assert default == {"Male": ("18-30", 1, 1, Decimal("100.000000")), "Female": ("70+", 1, 2, Decimal("125.000000"))}
    fixed = {r.gender: r.age_group for r in reports.patient_demographics(wh.read("dim_patient"), wh.read("fact_admission"), RUN_1, corrected=True).collect()}
    assert fixed == {"Male": "Under 18", "Female": "Unknown"}


def test_occupancy_trends_count_empty_days_once(first):
    wh, _ = first
    default = {r.full_date: (r.current_occupancy, r.total_admissions, r.avg_length_of_stay)
               for r in reports.occupancy_trends(wh.read("fact_admission"), CAL, RUN_1).collect()}
    assert min(default) == date(2024, 2, 10)
    assert default[date(2024, 3, 9)] == (1, 0, None)
    assert default[date(2024, 2, 20)] == (1, 0, None)
    fixed = {r.full_date: r.current_occupancy for r in reports.occupancy_trends(wh.read("fact_admission"), CAL, RUN_1, corrected=True).collect()}
    assert fixed[date(2024, 3, 9)] == 1 and fixed[date(2024, 2, 20)] == 0


@pytest.fixture(scope="module")
def second(spark, first):
    wh, _ = first
    fork = wh.fork(scratch_path(spark, "golden-2"))
    report = run_full_etl(fork, staging(spark, run_two_rows()), RUN_2, calendar=CAL)
    return fork, report


def test_second_run_counts(second):
    _, report = second
    assert {r.table_name: r.records_loaded for r in report.loads} == {"patients": 2, "doctors": 0, "admissions": 1, "procedures": 0}


def test_changed_patient_gets_a_second_version(second):
    wh, _ = second
    p1 = wh.read("dim_patient").filter("patient_id = 'P1'").orderBy("effective_start_date").collect()
    assert len(p1) == 2
    assert p1[0].effective_end_date == RUN_2 - timedelta(seconds=1) and not p1[0].is_current
    assert p1[1].effective_start_date == RUN_2 and p1[1].is_current and p1[1].phone == "555-0111"
    assert wh.read("dim_patient").filter("patient_id = 'P2'").count() == 1


def test_restaged_stay_keeps_its_key(first, second):
    before = {r.admission_id: r.admission_key for r in first[0].read("fact_admission").collect()}
    after = {r.admission_id: r for r in second[0].read("fact_admission").collect()}
    assert after["A2"].admission_key == before["A2"]
    assert (after["A2"].length_of_stay_days, after["A2"].treatment_cost, after["A2"].updated_date) == (1, Decimal("250.00"), RUN_2)


def test_expired_version_drops_out_of_demographics(second):
    wh, _ = second
    genders = {r.gender for r in reports.patient_demographics(wh.read("dim_patient"), wh.read("fact_admission"), RUN_2).collect()}
    assert genders == {"Female"}


def test_third_run_on_same_staging_changes_nothing(spark, second):
    wh, _ = second
    before = {t: wh.read(t).collect() for t in ("dim_patient", "dim_doctor", "fact_admission", "fact_procedure")}
    third = wh.fork(scratch_path(spark, "golden-3"))
    report = run_full_etl(third, staging(spark, run_two_rows()), RUN_2 + timedelta(days=1), calendar=CAL)
    assert all(r.records_loaded == 0 for r in report.loads)
    for t, rows in before.items():
        assert sorted(third.read(t).collect()) == sorted(rows)


def test_null_safe_option_versions_a_filled_email(spark, first):
    from wardwise.plans import loads
    from wardwise.plans.control import LoadControl

    wh = first[0].fork(scratch_path(spark, "golden-ns"))
    loads.load_patients(wh, LoadControl(wh), staging(spark, run_two_rows()).frame("patients_raw"), RUN_2, null_safe=True)
    assert wh.read("dim_patient").filter("patient_id = 'P2'").count() == 2
