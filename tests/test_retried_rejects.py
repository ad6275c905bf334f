"""Stays and procedures that were rejected reach the facts once what they refer to has arrived."""

from datetime import date

from golden import CAL, RUN_1, RUN_2, STAGED_2, patient, procedure, run_one_rows, staging
from wardwise.plans import loads
from wardwise.plans.control import LoadControl
from wardwise.plans.pipeline import open_warehouse
from wardwise.plans.reports import retried_rejects
from wardwise.session import scratch_path


def test_late_patient_brings_back_stay_and_procedure(spark):
    patients, doctors, stays, procs = run_one_rows()
    procs = [*procs, procedure("X4", "A9", "D1", 5, "7.00")]  # made up for the test: a stay that never arrives
    late = [*patients, patient("P9", "Female", date(1990, 1, 1), at=STAGED_2)]
    wh = open_warehouse(spark, scratch_path(spark, "retried"))
    control = LoadControl(wh)
    for run, people in ((RUN_1, patients), (RUN_2, late)):
        st = staging(spark, (people, doctors, stays, procs))
        loads.load_patients(wh, control, st.frame("patients_raw"), run)
        loads.load_doctors(wh, control, st.frame("doctors_raw"), run)
        loads.load_admissions(wh, control, st.frame("admissions_raw"), run, CAL, retry_rejects=True)
        loads.load_procedures(wh, control, st.frame("procedures_raw"), run, CAL, retry_rejects=True)

    assert {r.admission_id for r in wh.read("fact_admission").collect()} == {"A1", "A2", "A3", "A4"}
    assert {r.procedure_id for r in wh.read("fact_procedure").collect()} == {"X1", "X2", "X3"}
    assert loads.open_rejects(wh, "admissions").isEmpty()
    still = loads.open_rejects(wh, "procedures").collect()
    assert [(r.procedure_id, r.run_at) for r in still] == [("X4", RUN_2)] and '"duration_minutes":5' in still[0].staged_values
    told = retried_rejects(wh.read("procedure_rejects"), "procedures", "procedure_id", RUN_1, RUN_2).collect()
    assert {tuple(r) for r in told} == {
        ("procedures", "X3", "unknown_admission", "loaded", None),
        ("procedures", "X4", "unknown_admission", "rejected", "unknown_admission")}
