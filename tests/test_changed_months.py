"""Months of the department mart follow late changes, and one pass over the history equals a load per run."""

from datetime import date, datetime

from golden import CAL, RUN_1, RUN_2, STAGED_1, STAGED_2, doctor, patient, run_two_rows, stay, staging
from helpers import rows_of
from wardwise.plans import loads
from wardwise.plans.control import SEED_DATE, LoadControl
from wardwise.plans.pipeline import open_warehouse, refresh_changed_months
from wardwise.plans.schemas import PATIENT_TRACKED
from wardwise.session import scratch_path


def feeds(spark):
    patients, doctors, stays, procs = run_two_rows()
    patients = [*patients, patient("P9", "Male", date(1990, 1, 1), at=STAGED_2)]  # the stay A3 was rejected before and isn't sent again
    doctors = [*doctors, doctor("D4", None)]
    stays = [
        *stays,
        stay("B1", "P1", "D1", datetime(2024, 1, 5), None, "Elective", "10.00"),
        stay("B2", "P1", "D2", datetime(2024, 2, 5), None, "Elective", "20.00"),
        stay("B2", "P2", "D1", datetime(2024, 2, 6), datetime(2024, 2, 8), "Emergency", "25.00", at=STAGED_2),
        stay("B3", "P1", "D4", datetime(2024, 1, 5), None, "Elective", "30.00"),
        stay("B4", "P3", "D1", datetime(2024, 2, 7), None, "Elective", "1.00", at=STAGED_1),
        stay("B4", "P3", "D1", datetime(2024, 2, 7), None, "Elective", "2.00", at=STAGED_2),
        stay("B5", "P1", "D1", datetime(2023, 2, 7), None, "Elective", "2.00", at=STAGED_2),
    ]
    return staging(spark, (patients, doctors, stays, procs))


def test_one_pass_equals_a_load_and_refresh_per_run(spark):
    st = feeds(spark)
    stepwise = open_warehouse(spark, scratch_path(spark, "stepwise"))
    control, since, refreshed = LoadControl(stepwise), SEED_DATE, []
    for run in (RUN_1, RUN_2):
        loads.load_patients(stepwise, control, st.frame("patients_raw"), run)
        loads.load_doctors(stepwise, control, st.frame("doctors_raw"), run)
        loads.load_admissions(stepwise, control, st.frame("admissions_raw"), run, CAL)
        refreshed.append([m.month for m in refresh_changed_months(stepwise, since)])
        since = run
    assert refreshed == [[1, 2, 3], [2, 3]]
    assert refresh_changed_months(stepwise, RUN_2) == []

    at_once = open_warehouse(spark, scratch_path(spark, "at-once"))
    control = LoadControl(at_once)
    loads.load_history(at_once, control, "patients", st.frame("patients_raw"), [RUN_1, RUN_2], PATIENT_TRACKED)
    loads.load_history(at_once, control, "doctors", st.frame("doctors_raw"), [RUN_1, RUN_2], ())
    loads.load_stay_history(at_once, control, st.frame("admissions_raw"), [RUN_1, RUN_2], CAL)
    refresh_changed_months(at_once, SEED_DATE)
    for table in ("fact_admission", "department_performance"):
        assert rows_of(at_once.read(table)) == rows_of(stepwise.read(table)), table

    def logged(wh):
        log = wh.read("load_control").filter("table_name = 'admissions' and load_status = 'SUCCESS'")
        return {(r.updated_date, r.records_loaded) for r in log.collect()}

    assert logged(at_once) == logged(stepwise)
    january = [r for r in stepwise.read("department_performance").collect() if r.metric_month.month == 1]
    assert [(r.department, r.total_admissions, r.created_date) for r in january] == [("Cardiology", 1, RUN_1)]
