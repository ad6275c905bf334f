"""Delivered files are staged once; bills do not depend on the order of arrival.  All rows are made up."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

from golden import procedure, stay
from helpers import data_dir
from wardwise.plans import reports
from wardwise.plans.pipeline import open_warehouse
from wardwise.plans.schemas import ADMISSIONS_RAW, PROCEDURES_RAW
from wardwise.session import scratch_path
from wardwise.sources.staging import file_ingest
from wardwise.streaming.fact_streams import run_stream
from wardwise.streaming.stay_bills import procedure_sink, stay_bills, stay_sink, waiting_procedures

HEADER = ",".join(f.name for f in ADMISSIONS_RAW.fields[:11])
AT = datetime(2024, 3, 10, 5)


def line(key, cost="1.50"):
    return f'"{key}","P1","D1","2024-03-09 08:00:00.000000",,"","Elective","I10","a ""b"",\nc","{cost}",'


def test_each_file_is_staged_once_and_broken_records_are_kept(spark, tmp_path):
    folder, target = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    (folder / "one.csv").write_text("\n".join([HEADER, line("A1"), line("A2", "much"), line("A3")]) + "\n")
    staged, broken = file_ingest(spark, str(folder), ADMISSIONS_RAW, target, AT)
    rows = {r.admission_id: r for r in staged.collect()}
    assert set(rows) == {"A1", "A3"} and rows["A1"].diagnosis_description == 'a "b",\nc'
    assert (rows["A1"].discharge_date, rows["A1"].room_number, rows["A1"].treatment_cost) == (None, "", Decimal("1.50"))
    assert (rows["A1"].source_file, rows["A1"].load_timestamp) == ("one.csv", AT)
    assert [(r.file_name, "A2" in r.line and "much" in r.line) for r in broken.collect()] == [("one.csv", True)]
    (folder / "two.csv").write_text("\n".join([HEADER, line("A1")]) + "\n")
    for _ in range(2):
        staged, broken = file_ingest(spark, str(folder), ADMISSIONS_RAW, target, AT + timedelta(days=1))
        assert sorted((r.admission_id, r.source_file) for r in staged.collect()) == [("A1", "one.csv"), ("A1", "two.csv"), ("A3", "one.csv")]
        assert broken.count() == 1


def test_bills_wait_for_stays_and_follow_moved_procedures(spark, tmp_path):
    later = AT + timedelta(days=1)
    days = [datetime(2024, 3, 1), None]
    stays = [[stay("A1", "P1", "D1", *days, "Elective", "10.00", at=later)], [stay("A1", "P1", "D1", *days, "Elective", "99.00", at=AT), stay("A2", "P2", "D1", days[0], days[0], "Elective", "5.00", at=AT)]]
    procedures = [[procedure("X1", "A2", "D1", 5, "4.00", at=later), procedure("X3", "A9", "D1", 5, "7.00", at=AT)], [procedure("X1", "A1", "D1", 5, "1.00", at=AT), procedure("X2", "A1", "D1", 5, "2.00", at=AT)]]
    for order in (1, -1):
        wh = open_warehouse(spark, scratch_path(spark, "bills"))
        for k, (own_stays, own_procedures) in enumerate(zip(stays[::order], procedures[::order], strict=True)):
            parts = [("p", PROCEDURES_RAW, own_procedures, procedure_sink(wh)), ("s", ADMISSIONS_RAW, own_stays, stay_sink(wh))]
            for name, schema, rows, sink in parts[::order]:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{order}{name}")
                run_stream(spark, f"{tmp_path}/{order}{name}", schema, sink, f"{tmp_path}/{order}{name}-progress")
        found = {r.admission_id: (r.discharged, r.procedure_count, r.procedure_cost, r.bill) for r in stay_bills(wh).collect()}
        assert found == {"A1": (False, 1, Decimal("2.00"), Decimal("12.00")), "A2": (True, 1, Decimal("4.00"), Decimal("9.00"))}
        assert [r.procedure_id for r in waiting_procedures(wh).collect()] == ["X3"]


def test_cube_equals_sums_over_every_choice_of_labels(spark):
    from wardwise.plans import jobs

    wh = jobs.nightly_warehouse(spark, data_dir("sf0.001"))
    patients = {r.patient_key: r for r in wh.read("dim_patient").collect()}
    doctors = {r.doctor_key: r for r in wh.read("dim_doctor").collect()}
    names = ["department", "admission_month", "admission_type", "insurance_provider"]
    wanted = defaultdict(list)
    for r in wh.read("fact_admission").collect():
        day = datetime.strptime(str(r.admission_date_key), "%Y%m%d").date()
        labels = (doctors[r.doctor_key].department, day.replace(day=1), r.admission_type, patients[r.patient_key].insurance_provider)
        for n in range(5):
            for gone in combinations(range(4), n):
                wanted[(",".join(names[k] for k in gone), *(None if k in gone else x for k, x in enumerate(labels)))].append((patients[r.patient_key].patient_id, r.treatment_cost, r.insurance_claim_amount))

    def total(values):
        return sum(v for v in values if v is not None) if any(v is not None for v in values) else None

    found = {tuple(r)[:5]: tuple(r)[5:] for r in reports.stay_cube(*(wh.read(t) for t in ("fact_admission", "dim_patient", "dim_doctor"))).collect()}
    assert found == {k: (len(v), len({p for p, _, _ in v}), total([c for _, c, _ in v]), total([c for _, _, c in v])) for k, v in wanted.items()}
