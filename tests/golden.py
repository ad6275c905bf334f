"""A small hospital, made up for the tests, worked by hand through two nightly runs."""

from datetime import date, datetime
from decimal import Decimal

from wardwise.operators.calendar import Calendar
from wardwise.plans.schemas import ADMISSIONS_RAW, DOCTORS_RAW, PATIENTS_RAW, PROCEDURES_RAW
from wardwise.sources.staging import Staging

CAL = Calendar(date(2024, 1, 1), date(2024, 12, 31))
STAGED_1, RUN_1 = datetime(2024, 3, 10, 11), datetime(2024, 3, 10, 12)
STAGED_2, RUN_2 = datetime(2024, 3, 11, 11), datetime(2024, 3, 11, 12)


def patient(pid, gender, born, email="p@mail.test", phone="555-0100", at=STAGED_1):
    return (pid, "First", "Last", born, gender, phone, email, "1 Main St", "Springfield", "TX", "75001",
            "Acme Health", "Kin", "555-0199", at, "patients_1.csv")


def doctor(did, department, at=STAGED_1):
    return (did, "Doc", "Tor", "Medicine", department, date(2010, 1, 1), Decimal("100000.00"), "555-0200",
            "d@mail.test", "LIC1", at, "doctors_1.csv")


def stay(aid, pid, did, admitted, discharged, kind, cost, at=STAGED_1):
    return (aid, pid, did, admitted, discharged, "101", kind, "I10", "Hypertension", Decimal(cost), None, at, "admissions_1.csv")


def procedure(xid, aid, did, minutes, cost, at=STAGED_1):
    return (xid, aid, "PX1", "Scan", datetime(2024, 3, 9), minutes, Decimal(cost), did, at, "procedures_1.csv")


def run_one_rows():
    patients = [patient("P1", "Male", date(2006, 12, 31)), patient("P2", "Female", None, email=None)]
    doctors = [doctor("D1", "Cardiology"), doctor("D2", "Oncology")]
    stays = [
        stay("A1", "P1", "D1", datetime(2024, 3, 8, 23, 50), datetime(2024, 3, 9, 0, 10), "Emergency", "100.00"),
        stay("A2", "P2", "D1", datetime(2024, 3, 10, 8, 14), None, "Elective", "200.00"),
        stay("A3", "P9", "D1", datetime(2024, 3, 10, 9, 0), None, "Elective", "999.00"),
        stay("A4", "P2", "D2", datetime(2024, 3, 1, 10, 30), datetime(2024, 3, 10, 9, 45), "Elective", "50.00"),
    ]
    procs = [procedure("X1", "A1", "D1", 10, "10.00"), procedure("X2", "A1", "D2", 15, "20.00"), procedure("X3", "A3", "D1", 5, "5.00")]
    return patients, doctors, stays, procs


def run_two_rows():
    patients, doctors, stays, procs = run_one_rows()
    patients = patients + [
        patient("P1", "Male", date(2006, 12, 31), phone="555-0111", at=STAGED_2),
        patient("P2", "Female", None, email="p2@mail.test", at=STAGED_2),
        patient("P3", "Female", date(1980, 5, 5), at=STAGED_2),
    ]
    stays = stays + [stay("A2", "P2", "D1", datetime(2024, 3, 10, 8, 14), datetime(2024, 3, 11, 9, 0), "Elective", "250.00", at=STAGED_2)]
    return patients, doctors, stays, procs


def staging(spark, rows) -> Staging:
    patients, doctors, stays, procs = rows
    return Staging({
        "patients_raw": spark.createDataFrame(patients, PATIENTS_RAW),
        "doctors_raw": spark.createDataFrame(doctors, DOCTORS_RAW),
        "admissions_raw": spark.createDataFrame(stays, ADMISSIONS_RAW),
        "procedures_raw": spark.createDataFrame(procs, PROCEDURES_RAW),
    })
