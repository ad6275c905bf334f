"""A warehouse without a withdrawn delivery equals one that never received it."""

from datetime import datetime

from golden import CAL, RUN_2, STAGED_1, STAGED_2, doctor, procedure, run_two_rows, stay, staging
from helpers import counting, rows_of
from wardwise.plans.pipeline import open_warehouse, run_full_etl
from wardwise.plans.reports import admission_star
from wardwise.plans.withdrawal import withdraw_deliveries, without_withdrawn
from wardwise.session import scratch_path

IN_MARCH = datetime(2024, 3, 8)


def feeds(spark):
    patients, doctors, stays, procs = run_two_rows()
    return staging(spark, (
        patients,
        [*doctors, doctor("D9", "Surgery", at=STAGED_2)],
        [
            *stays,
            stay("C1", "P3", "D1", IN_MARCH, None, "Elective", "1.00"),  # its patient came with the withdrawn delivery
            stay("C2", "P1", "D1", IN_MARCH, None, "Elective", "1.00"), stay("C2", "P7", "D1", IN_MARCH, None, "Elective", "1.00", at=STAGED_2),
            stay("C3", "P1", "D1", IN_MARCH, None, "Elective", "1.00"), stay("C3", "P1", "D2", IN_MARCH, None, "Elective", "1.00", at=STAGED_2),
            stay("C4", "P1", "D1", IN_MARCH, None, "Elective", "1.00", at=STAGED_2), stay(None, "P1", "D1", IN_MARCH, None, "Elective", "1.00", at=STAGED_2),
        ],
        [
            *procs,
            procedure("Y1", "C1", "D1", 1, "1.00"), procedure("Y2", "C2", "D1", 1, "1.00"), procedure("Y3", "C3", "D9", 1, "1.00"),
            procedure("Y4", "C3", "D1", 1, "1.00"), procedure("Y4", "C3", "D1", 2, "1.00", at=STAGED_2), procedure("Y5", "C4", "D1", 1, "1.00"),
        ],
    ))


def test_equals_a_warehouse_that_never_had_the_rows(spark):
    st = feeds(spark)
    wh = open_warehouse(spark, scratch_path(spark, "faulty"))
    run_full_etl(wh, st, RUN_2, calendar=CAL)
    done = withdraw_deliveries(wh, st, STAGED_2, RUN_2, scratch_path(spark, "corrected"), RUN_2, CAL)

    rest = without_withdrawn(done.warehouse, st)
    assert {r[0] for r in rest.frame("admissions_raw").select("load_timestamp").distinct().collect()} == {STAGED_1}
    clean = open_warehouse(spark, scratch_path(spark, "clean"))
    run_full_etl(clean, rest, RUN_2, calendar=CAL)

    def contents(w):
        star = admission_star(w.read("fact_admission"), w.read("fact_procedure"), w.read("dim_patient"), w.read("dim_doctor"), CAL)
        dates = ("created_date", "updated_date", "effective_start_date")
        dims = [w.read(t).drop(k, *dates) for t, k in (("dim_patient", "patient_key"), ("dim_doctor", "doctor_key"))]
        marts = [w.read(t) for t in ("daily_hospital_metrics", "department_performance")]
        return [rows_of(f) for f in (star, *dims, *marts)]

    assert contents(done.warehouse) == contents(clean)
    assert {tuple(r) for r in done.effects.collect()} == {
        ("dim_patient", "P1", "changed"), ("dim_patient", "P2", "changed"), ("dim_patient", "P3", "removed"), ("dim_doctor", "D9", "removed"),
        ("fact_admission", "A2", "changed"), ("fact_admission", "C1", "removed"), ("fact_admission", "C2", "added"),
        ("fact_admission", "C3", "changed"), ("fact_admission", "C4", "removed"),
        ("fact_procedure", "Y1", "removed"), ("fact_procedure", "Y2", "added"), ("fact_procedure", "Y3", "removed"),
        ("fact_procedure", "Y4", "changed"), ("fact_procedure", "Y5", "removed"),
    }
    before, after = ({r.admission_id: r.admission_key for r in w.read("fact_admission").collect()} for w in (wh, done.warehouse))
    assert all(after[k] == v for k, v in before.items() if k in after)
    kept = done.warehouse.read("quarantine").filter("reason = 'withdrawn'")
    assert kept.count() == sum(st.frame(t).filter(st.frame(t).load_timestamp == STAGED_2).count() for t in st.frames)


def test_remaining_procedures_are_judged_once(spark):
    """The feed is read for the quarantine, for the affected ids and for their remaining rows."""
    st = feeds(spark)
    wh = open_warehouse(spark, scratch_path(spark, "judged"))
    run_full_etl(wh, st, RUN_2, calendar=CAL)
    procedures, read = counting(st.frame("procedures_raw"))
    withdraw_deliveries(wh, st.with_frame("procedures_raw", procedures), STAGED_2, RUN_2, scratch_path(spark, "judged-rest"), RUN_2, CAL)
    assert read.value == 3 * st.frame("procedures_raw").count()
