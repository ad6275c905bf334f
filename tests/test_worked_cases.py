"""Small cases worked by hand: cleaning, changes and versions of patients, reconciliation, doctors, rooms, outliers and jumps."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from golden import patient, run_two_rows, staging
from wardwise.operators.quality import change_jumps, group_quartiles, iqr_outliers
from wardwise.operators.scd2 import scd2_versions
from wardwise.plans import jobs, reports
from wardwise.plans.cleaning import clean_patients
from wardwise.plans.schemas import PATIENTS_RAW

EARLY, LATE = datetime(2022, 5, 1, 5), datetime(2024, 5, 1, 5)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """A folder with the feeds of the small hospital, and two patients staged years apart."""
    folder = tmp_path_factory.mktemp("feeds")
    patients, *others = run_two_rows()
    patients = patients + [
        patient("P7", "Male", date(1990, 1, 1), email=None, at=EARLY), patient("P7", "Male", date(1990, 1, 1), phone="555-0177", at=LATE),
        patient("P8", "Male", date(1990, 1, 1), at=EARLY), patient("P8", "Other", date(1990, 1, 2), at=LATE),
    ]
    for name, frame in staging(spark, (patients, *others)).frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_cleaning_joins_spellings_of_one_patient(spark):
    rows = [list(patient(pid, "Male", None, email=mail, at=at)) for pid, mail, at in [
        (" p1 ", " A@Mail.Test ", EARLY), ("P1", "   ", LATE), ("  ", "x@mail.test", LATE), (None, None, LATE), ("P2", "B@mail.test", LATE)]]
    rows[4][2] = "José"
    cleaned, dropped = clean_patients(spark.createDataFrame(rows, PATIENTS_RAW))
    assert {(r.patient_id, r.email, r.last_name, r.load_timestamp) for r in cleaned.collect() if r.patient_id} == {
        ("P1", None, "Last", LATE), ("P2", "b@mail.test", "José", LATE)}
    assert dropped.count() == 2


def test_changes_to_and_from_null_are_told_apart(spark, feeds):
    got = {r.patient_id: (r.changed_columns, r.changed_columns_null_safe) for r in jobs.scd2_detect_changes(spark, feeds).collect()}
    assert got == {"P7": ("phone", "phone,email")}


def test_layers_differ_by_what_was_rejected(spark, feeds):
    got = {r.table_name: tuple(r)[1:] for r in jobs.reconcile_layers(spark, feeds).collect()}
    assert got == {
        "patients": (5, 5, 0, None, None, None),
        "doctors": (2, 2, 0, None, None, None),
        "admissions": (4, 3, 1, Decimal("1399.00"), Decimal("400.00"), Decimal("999.00")),
        "procedures": (3, 2, 1, Decimal("35.00"), Decimal("30.00"), Decimal("5.00")),
    }


def test_preview_shows_the_smallest_keys_in_order(spark, feeds):
    assert [r.admission_id for r in jobs.table_preview(spark, feeds).collect()] == ["A1", "A2", "A4"]


def test_versions_are_numbered_by_their_start(spark):
    dim = spark.createDataFrame([("P1", LATE), ("P1", EARLY), ("P2", LATE)], "patient_id string, effective_start_date timestamp_ntz")
    assert {tuple(r) for r in scd2_versions(dim, "patient_id").collect()} == {("P1", EARLY, 1, 2), ("P1", LATE, 2, 2), ("P2", LATE, 1, 1)}


def test_a_doctor_with_only_stays_or_only_procedures_is_listed(spark):
    stays = spark.createDataFrame(
        [(1, 10, 20240301, Decimal("100.00")), (1, 10, 20240331, Decimal("50.00")), (1, 11, 20240401, Decimal("9.00")), (None, 12, 20240301, Decimal("1.00"))],
        "doctor_key long, patient_key long, admission_date_key int, treatment_cost decimal(10,2)")
    procedures = spark.createDataFrame(
        [(2, 20240315, Decimal("5.00"), 10), (2, 20240316, None, 15), (2, 20240229, Decimal("7.00"), 99)],
        "performing_doctor_key long, procedure_date_key int, cost decimal(10,2), duration_minutes int")
    got = {r.doctor_key: (r.metric_month, r.total_patients, r.total_procedures, r.total_revenue, r.average_procedure_duration)
           for r in reports.doctor_productivity(stays, procedures, date(2024, 3, 9), LATE).collect()}
    month = date(2024, 3, 1)
    assert got == {1: (month, 1, 0, Decimal("150.00"), None), 2: (month, 0, 2, Decimal("5.00"), Decimal("12.50"))}


def test_a_room_is_free_on_the_day_of_discharge(spark):
    stays = spark.createDataFrame(
        [("101", 20231230, 20240102), ("101", 20240102, None), ("101", 20240103, 20240103), ("102", 20240109, None), ("", 20240101, None), (None, 20240101, None)],
        "room_number string, admission_date_key int, discharge_date_key int")
    got = {(r.room_number, r.day.day): r.occupants for r in reports.room_occupancy(stays, date(2024, 1, 1), date(2024, 1, 3)).collect()}
    assert got == {("101", 1): 1, ("101", 2): 1, ("101", 3): 1, ("102", 1): 0, ("102", 2): 0, ("102", 3): 0}


def test_procedure_groups_need_the_least_count(spark):
    rows = [("Scan", "PX1", 20241201, Decimal("2.00"), 5, 1)] * 3 + [("Scan", "PX2", 20241201, Decimal("90.00"), 5, 1)] * 2 + [("Scan", "PX2", 20230101, Decimal("1.00"), 5, 1)]
    facts = spark.createDataFrame(rows, "procedure_name string, procedure_code string, procedure_date_key int, cost decimal(10,2), duration_minutes int, performing_doctor_key long")
    got = reports.top_procedures(facts, datetime(2025, 1, 1, 12), k=None, min_count=3).collect()
    assert [(r.procedure_code, r.procedure_count, r.total_revenue) for r in got] == [("PX1", 3, Decimal("6.00"))]


def test_outliers_lie_beyond_the_fences_of_their_own_group(spark):
    values = [("a", v) for v in (10, 11, 12, 13, 100, -80)] + [("b", 100), ("b", 100), (None, 5), ("a", None)]
    costs = spark.createDataFrame([(g, None if v is None else Decimal(v)) for g, v in values], "code string, cost decimal(10,2)")
    got = {(r.code, int(r.cost), r.direction) for r in iqr_outliers(costs, "code", "cost", group_quartiles(costs, "code", "cost")).collect()}
    assert got == {("a", 100, "high"), ("a", -80, "low")}


def test_a_jump_is_more_than_half_of_the_day_before(spark):
    amounts = [100, 150, 300, 149, 0, 50]
    daily = spark.createDataFrame([(date(2024, 1, 1 + k), Decimal(v)) for k, v in enumerate(amounts)], "day date, revenue decimal(20,2)")
    got = {r.day.day: r.change_ratio for r in change_jumps(daily, "day", "revenue", 0.5, date(2024, 1, 2)).collect()}
    assert got == {3: 1.0, 4: pytest.approx(-151 / 300), 5: -1.0}
