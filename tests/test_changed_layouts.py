"""Files of several layouts, made up for the test, become one staged feed."""

from datetime import date, datetime

from wardwise.plans.schemas import PATIENTS_RAW
from wardwise.session import scratch_path
from wardwise.sources.layouts import ingest_layouts

AT = datetime(2025, 1, 2, 5)


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('patient_id,phone,date_of_birth\n"P1","555 ","1990-01-02"\n"P2","",\n"P3",,"not a date"\n"P1","555 ","1990-01-02"\n')
    (tmp_path / "b.csv").write_text('PHONE_NUMBER,Language,PATIENT_ID,phone\n"one\nline ""more""","en","P4","second"\n')
    (tmp_path / "c.csv").write_text("patient_id,phone,date_of_birth\n")
    rows, quarantine, layouts = ingest_layouts(spark, str(tmp_path), PATIENTS_RAW, scratch_path(spark, "staged"), AT, {"phone_number": "phone"})
    assert rows.schema.names == PATIENTS_RAW.names
    assert sorted((r.patient_id, r.phone, r.date_of_birth, r.city, r.source_file, r.load_timestamp) for r in rows.collect()) == [
        ("P1", "555 ", date(1990, 1, 2), None, "a.csv", AT), ("P1", "555 ", date(1990, 1, 2), None, "a.csv", AT),
        ("P2", "", None, None, "a.csv", AT), ("P4", 'one\nline "more"', None, None, "b.csv", AT)]
    assert [(r.file_name, r.line.strip()) for r in quarantine.collect()] == [("a.csv", '"P3",,"not a date"')]
    report = {r.file_name: (len(r.missing), r.undeclared) for r in layouts.collect()}
    assert report == {"a.csv": (11, []), "b.csv": (12, ["Language", "phone"]), "c.csv": (11, [])}
