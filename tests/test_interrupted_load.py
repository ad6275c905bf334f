"""A load that is killed before it publishes leaves nothing behind; rows that break a rule stay out."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from golden import CAL, RUN_1, RUN_2, patient, run_one_rows, staging, stay
from wardwise.plans import loads
from wardwise.plans.control import LoadControl
from wardwise.plans.pipeline import default_loaders, open_warehouse, run_full_etl
from wardwise.session import scratch_path


class Killed(BaseException):
    pass


def test_killed_load_publishes_neither_rows_nor_watermark(spark):
    root = scratch_path(spark, "killed")
    wh, feeds = open_warehouse(spark, root), staging(spark, run_one_rows())
    control = LoadControl(wh)
    loads.load_patients(wh, control, feeds.frame("patients_raw"), RUN_1)
    loads.load_doctors(wh, control, feeds.frame("doctors_raw"), RUN_1)
    with mock.patch.object(wh, "commit", side_effect=Killed), pytest.raises(Killed):
        loads.load_admissions(wh, control, feeds.frame("admissions_raw"), RUN_1, CAL)

    again = open_warehouse(spark, root)
    assert again.read("fact_admission").isEmpty() and again.read("admission_rejects").isEmpty()
    assert LoadControl(again).watermark("admissions").year == 1900
    assert LoadControl(again).watermark("patients") == RUN_1

    run_full_etl(again, feeds, RUN_2, calendar=CAL)
    stays = again.read("fact_admission").collect()
    assert {(r.admission_id, r.created_date, r.updated_date) for r in stays} == {(a, RUN_2, RUN_2) for a in ("A1", "A2", "A4")}
    assert again.read("admission_rejects").count() == 1
    assert LoadControl(again).watermark("admissions") == RUN_2


def test_rows_that_break_a_rule_are_quarantined_whole(spark):
    patients, doctors, stays, procs = run_one_rows()
    # Made up for the test: a phone number longer than its column and a stay without id.
    patients[0] = patient("P1", "Male", None, phone="555-0100 ext. 0123456789")
    stays = [*stays, stay(None, "P2", "D1", RUN_1, None, "Elective", "1.00")]
    wh = open_warehouse(spark, scratch_path(spark, "enforced"))
    run_full_etl(wh, staging(spark, (patients, doctors, stays, procs)), RUN_1, calendar=CAL, loaders=default_loaders(enforce_rules=True))
    held = wh.read("quarantine").select("table_name", "business_key", "reason", F.get_json_object("staged_values", "$.phone")).collect()
    assert {tuple(r) for r in held} == {
        ("patients_raw", "P1", "phone", "555-0100 ext. 0123456789"), ("admissions_raw", None, "admission_id", None)}
    assert [r.patient_id for r in wh.read("dim_patient").collect()] == ["P2"]
    # The stay of the patient taken out is rejected as one of an unknown patient.
    assert {(r.admission_id, r.reason) for r in wh.read("admission_rejects").collect()} == {("A1", "unknown_patient"), ("A3", "unknown_patient")}
