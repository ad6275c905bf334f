"""Reports worked by hand: returns within thirty days, shifts, delivered files, load attempts, valid versions."""

from datetime import date, datetime

from golden import CAL, STAGED_2, stay
from wardwise.operators.quality import load_attempts
from wardwise.operators.scd2 import version_at
from wardwise.plans.reports import file_lineage, readmission_rates, shift_workload
from wardwise.plans.schemas import ADMISSIONS_RAW


def facts(spark, rows):
    return spark.createDataFrame(
        rows, "patient_key long, doctor_key long, admission_date_key int, admission_time_key int, discharge_date_key int, discharge_time_key int")


def test_readmissions_count_returns_of_one_to_thirty_days(spark):
    stays = facts(spark, [
        (1, 1, 20240101, 0, 20240105, 0),   # back on the 30th day, under a later version of the patient
        (2, 2, 20240204, 0, 20240204, 0),   # back the same day only
        (2, 1, 20240204, 0, 20240304, 0),   # back after 31 days
        (2, 1, 20240404, 0, None, None),
        (3, 1, 20240110, 0, 20240105, 0),   # recorded as discharged before it began: not its own return
    ])
    people = spark.createDataFrame([(1, "P1"), (2, "P1"), (3, "P3")], "patient_key long, patient_id string")
    doctors = spark.createDataFrame([(1, "Cardiology"), (2, None)], "doctor_key long, department string")
    got = {(r.department, r.discharge_month): (r.discharges, r.readmitted, r.readmission_rate) for r in readmission_rates(stays, people, doctors).collect()}
    assert got == {
        ("Cardiology", date(2024, 1, 1)): (2, 1, 0.5),
        (None, date(2024, 2, 1)): (1, 0, 0.0),
        ("Cardiology", date(2024, 3, 1)): (1, 0, 0.0),
    }


def test_shift_workload_lists_every_weekday_and_shift(spark):
    stays = facts(spark, [(1, 1, 20240101, 645, 20240102, 700), (1, 1, 20240101, 2300, None, None)])
    procedures = spark.createDataFrame([(20240107, 1500)], "procedure_date_key int, procedure_time_key int")
    rows = {(r.day_name, r.shift): (r.admissions, r.discharges, r.procedures) for r in shift_workload(stays, procedures, CAL).collect()}
    assert len(rows) == 21
    assert {k: v for k, v in rows.items() if any(v)} == {
        ("Monday", "Night"): (2, 0, 0), ("Tuesday", "Day"): (0, 1, 0), ("Sunday", "Evening"): (0, 0, 1)}


def test_every_row_of_a_file_has_one_fate(spark):
    at = datetime(2024, 3, 1)
    rows = [stay("A1", "P1", "D1", at, None, "Elective", "1.00")] * 2 + [
        stay("A2", "P1", "D1", at, None, "Elective", "1.00"), stay(None, "P1", "D1", at, None, "Elective", "1.00"),
        (*stay("A2", "P1", "D1", at, at, "Elective", "2.00", at=STAGED_2)[:-1], None)]
    loaded = spark.createDataFrame([("A1",)], "admission_id string")
    got = {tuple(r) for r in file_lineage(spark.createDataFrame(rows, ADMISSIONS_RAW), loaded, "admissions", "admission_id").collect()}
    assert got == {("admissions", "admissions_1.csv", 4, 1, 2, 0, 1), ("admissions", None, 1, 0, 0, 1, 0)}


def test_attempts_end_with_the_next_row_of_their_feed(spark):
    def at(second):
        return datetime(2024, 1, 1, 6, 0, second, 900_000)

    log = spark.createDataFrame([
        ("patients", "READY", None, at(0)), ("patients", "RUNNING", None, at(1)), ("doctors", "RUNNING", None, at(2)),
        ("patients", "SUCCESS", 7, at(4)), ("patients", "RUNNING", None, at(5)), ("patients", "RUNNING", None, at(6)),
        ("doctors", "FAILED", None, at(9)),
    ], "table_name string, load_status string, records_loaded int, updated_date timestamp_ntz")
    assert {tuple(r) for r in load_attempts(log).collect()} == {
        ("patients", at(1), at(4), "SUCCESS", 3, 7), ("doctors", at(2), at(9), "FAILED", 7, None),
        ("patients", at(5), None, "UNFINISHED", None, None), ("patients", at(6), None, "UNFINISHED", None, None)}


def test_a_version_holds_until_the_next_one_starts(spark):
    first, second = datetime(2024, 1, 1), datetime(2024, 2, 1)
    dim = spark.createDataFrame([("P1", first, 1), ("P1", second, 2)], "patient_id string, effective_start_date timestamp_ntz, patient_key long")
    moments = [datetime(2023, 12, 31), first, datetime(2024, 1, 31, 23, 59, 59, 500_000), second]
    rows = spark.createDataFrame([("P1", m) for m in moments], "patient_id string, moment timestamp_ntz")
    got = {r.moment: r.key for r in version_at(rows, dim, "patient_id", "moment", {"patient_key": "key"}).collect()}
    assert got == dict(zip(moments, [None, 1, 1, 2]))
