"""The change feed between two runs, and loads from cleaned feeds, over a small hospital made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from golden import CAL, RUN_1, RUN_2, STAGED_2, doctor, patient, procedure, run_two_rows, stay, staging
from wardwise.functions.text import title_case
from wardwise.plans import loads
from wardwise.plans.cleaning import write_clean_zone
from wardwise.plans.control import LoadControl
from wardwise.plans.pipeline import open_warehouse, run_full_etl
from wardwise.plans.reports import treated_stays
from wardwise.session import scratch_path


@pytest.fixture(scope="module")
def two_runs(spark):
    patients, doctors, stays, procs = run_two_rows()
    doctors = [*doctors, doctor("D2", "Surgery", at=STAGED_2), doctor("D3", "Surgery", at=STAGED_2)]
    stays = [*stays, stay("A1", "P1", "D1", datetime(2024, 3, 8, 23, 50), datetime(2024, 3, 9, 0, 10), "Emergency", "100.00", at=STAGED_2)]
    procs = [*procs, procedure("X1", "A1", "D1", 99, "99.00", at=STAGED_2), procedure("X5", "A2", "D3", 5, "1.00", at=STAGED_2)]
    st, wh = staging(spark, (patients, doctors, stays, procs)), open_warehouse(spark, scratch_path(spark, "followed"))
    control = LoadControl(wh)
    for run in (RUN_1, RUN_2):
        loads.load_patients(wh, control, st.frame("patients_raw"), run)
        loads.load_doctors(wh, control, st.frame("doctors_raw"), run)
        loads.load_admissions(wh, control, st.frame("admissions_raw"), run, CAL)
        loads.load_procedures(wh, control, st.frame("procedures_raw"), run, CAL)
    return wh


def test_title_case_keeps_white_space(spark):
    words = spark.createDataFrame([("sHORT  stay\tUNIT",), ("élan",), ("x-RAY",), (None,), ("",)], "v string")
    assert [r[0] for r in words.select(title_case(words.v)).collect()] == ["Short  Stay\tUnit", "Élan", "X-ray", None, ""]


def test_spelling_no_longer_loses_stays(spark):
    patients = [patient("p1 ", "Male", date(1990, 1, 1)), patient("P2", "Male", None), patient("  ", "Male", None)]
    doctors = [doctor("D1", "INTERNAL medicine"), doctor(" d1", "internal  medicine", at=STAGED_2)]
    stays = [
        stay("A1", "P1", "d1", datetime(2024, 3, 8), None, "EMERGENCY ", "1.00"),
        stay("a1", "P2", "D1", datetime(2024, 3, 8), None, "elective", "2.00", at=STAGED_2),
        stay("A2", "P9", "D1", datetime(2024, 3, 8), None, "elective", "3.00"),
        stay(None, "P1", "D1", datetime(2024, 3, 8), None, "elective", "3.00"),
    ]
    procs = [procedure("X1", " A1", "D1", 1, "1.00"), procedure("x1", "a1", "d1", 1, "1.00"), procedure("X2", "A1", "D1", 1, "1.00")]
    zone, dropped = write_clean_zone(staging(spark, (patients, doctors, stays, procs)), scratch_path(spark, "zone"), RUN_2)
    assert dropped == {"patients_raw": 1, "doctors_raw": 0, "admissions_raw": 1, "procedures_raw": 0}
    wh = open_warehouse(spark, scratch_path(spark, "clean"))
    run_full_etl(wh, zone, RUN_2, calendar=CAL)
    got = treated_stays(wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_patient"), wh.read("dim_doctor"))
    assert [tuple(r) for r in got.collect()] == [("A1", "P2", "D1", "Internal  Medicine", "Elective", "I10", Decimal("2.00"), 2)]
