"""The monitoring and business reports as named SQL views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wardwise.operators import quality
from wardwise.operators.calendar import Calendar
from wardwise.plans import reports
from wardwise.sources.warehouse import Warehouse


def register_report_views(wh: Warehouse, control_log: DataFrame, audit_log: DataFrame, calendar: Calendar, as_of: datetime) -> list[str]:
    """Register six temporary views over the warehouse as of a moment, and return their names.

    The views are computed when they are read.
    """
    stays, procedures, patients = wh.read("fact_admission"), wh.read("fact_procedure"), wh.read("dim_patient")
    views = {
        "v_load_status": quality.load_status(quality.state_as_of(control_log, as_of), as_of),
        "v_data_quality_summary": quality.quality_summary(audit_log, as_of),
        "v_occupancy_trends": reports.occupancy_trends(stays, calendar, as_of),
        "v_department_revenue": reports.department_revenue(stays, procedures, wh.read("dim_doctor"), patients, as_of),
        "v_top_procedures": reports.top_procedures(procedures, as_of, k=None),
        "v_patient_demographics": reports.patient_demographics(patients, stays, as_of),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)
    return list(views)
