"""Stream loads: a replayed batch changes nothing, a restart resumes, cuts do not matter."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from helpers import counting, data_dir
from wardwise.operators.calendar import Calendar
from wardwise.plans import loads
from wardwise.plans.control import LoadControl
from wardwise.plans.pipeline import open_warehouse
from wardwise.plans.schemas import ADMISSIONS_RAW
from wardwise.session import scratch_path
from wardwise.sources.staging import Staging
from wardwise.streaming.fact_streams import AdmissionStreamSink, ProcedureStreamSink, run_stream

CAL = Calendar(date(2020, 1, 1), date(2025, 12, 31))
AT = datetime(2025, 1, 1, 6)


def _dims(spark, st):
    wh = open_warehouse(spark, scratch_path(spark, "stream"))
    control = LoadControl(wh)
    loads.load_patients(wh, control, st.frame("patients_raw"), AT)
    loads.load_doctors(wh, control, st.frame("doctors_raw"), AT)
    return wh


def _facts(wh):
    return sorted(wh.read("fact_admission").drop("admission_key").collect())


@pytest.fixture(scope="module")
def staged(spark):
    return Staging.from_folder(spark, data_dir("sf0.001"))


def test_replayed_batch_changes_nothing(spark, staged):
    wh = _dims(spark, staged)
    sink = AdmissionStreamSink(wh, CAL)
    batch = staged.frame("admissions_raw")
    sink(batch, 0)
    once = _facts(wh)
    sink(batch, 0)
    assert _facts(wh) == once


def test_restart_and_cuts_give_the_same_fact(spark, staged):
    adm = staged.frame("admissions_raw")
    cut = datetime(2023, 1, 1)
    folder = scratch_path(spark, "stream-src")
    adm.filter(F.col("load_timestamp") < cut).write.parquet(f"{folder}/part=1")

    whole = _dims(spark, staged)
    AdmissionStreamSink(whole, CAL)(adm, 0)

    wh = _dims(spark, staged)
    checkpoint = f"{wh.root}/_checkpoints/admissions"
    run_stream(spark, folder, ADMISSIONS_RAW, AdmissionStreamSink(wh, CAL), checkpoint, max_files=1)
    adm.filter(F.col("load_timestamp") >= cut).write.parquet(f"{folder}/part=2")
    run_stream(spark, folder, ADMISSIONS_RAW, AdmissionStreamSink(wh, CAL), checkpoint, max_files=1)
    assert _facts(wh) == _facts(whole)


def test_a_new_checkpoint_loads_its_feed(spark, staged):
    adm = staged.frame("admissions_raw")
    cut = datetime(2023, 1, 1)
    wh = _dims(spark, staged)
    for name, part in (("early", adm.filter(F.col("load_timestamp") < cut)), ("late", adm.filter(F.col("load_timestamp") >= cut))):
        folder = scratch_path(spark, f"stream-{name}")
        part.write.parquet(folder)
        for _ in range(2):  # the second start finds nothing new
            run_stream(spark, folder, ADMISSIONS_RAW, AdmissionStreamSink(wh, CAL), f"{wh.root}/_checkpoints/{name}")
    whole = _dims(spark, staged)
    AdmissionStreamSink(whole, CAL)(adm, 0)
    assert _facts(wh) == _facts(whole)


def test_a_micro_batch_is_judged_once(spark, staged):
    """One pass judges the deliveries, another finds those without an id."""
    wh = _dims(spark, staged)
    for table, sink in (("admissions_raw", AdmissionStreamSink(wh, CAL)), ("procedures_raw", ProcedureStreamSink(wh, CAL))):
        batch, read = counting(staged.frame(table))
        sink(batch, 0)
        assert read.value == 2 * staged.frame(table).count(), table
