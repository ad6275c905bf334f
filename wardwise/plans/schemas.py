"""Schemas of the hospital model: four staged feeds, the star schema, logs and marts."""

from __future__ import annotations

from pyspark.sql import types as T

from wardwise.sources.warehouse import TableSpec

S, D, I, L, B = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


STAGE_TAIL = (("load_timestamp", TS), ("source_file", S))

PATIENT_ATTRS = [
    "first_name", "last_name", "date_of_birth", "gender", "phone", "email", "address_line1",
    "city", "state", "zip_code", "insurance_provider", "emergency_contact_name", "emergency_contact_phone",
]
PATIENT_TRACKED = [
    "phone", "email", "address_line1", "city", "state", "zip_code",
    "insurance_provider", "emergency_contact_name", "emergency_contact_phone",
]
DOCTOR_ATTRS = ["first_name", "last_name", "specialization", "department", "hire_date", "salary", "phone", "email", "license_number"]
DOCTOR_TRACKED = ["salary", "department", "phone", "email", "specialization"]

PATIENTS_RAW = _schema(
    ("patient_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", D), ("gender", S),
    ("phone", S), ("email", S), ("address_line1", S), ("city", S), ("state", S), ("zip_code", S),
    ("insurance_provider", S), ("emergency_contact_name", S), ("emergency_contact_phone", S), *STAGE_TAIL,
)
DOCTORS_RAW = _schema(
    ("doctor_id", S), ("first_name", S), ("last_name", S), ("specialization", S), ("department", S),
    ("hire_date", D), ("salary", MONEY), ("phone", S), ("email", S), ("license_number", S), *STAGE_TAIL,
)
ADMISSIONS_RAW = _schema(
    ("admission_id", S), ("patient_id", S), ("doctor_id", S), ("admission_date", TS), ("discharge_date", TS),
    ("room_number", S), ("admission_type", S), ("diagnosis_code", S), ("diagnosis_description", S),
    ("treatment_cost", MONEY), ("insurance_claim_amount", MONEY), *STAGE_TAIL,
)
PROCEDURES_RAW = _schema(
    ("procedure_id", S), ("admission_id", S), ("procedure_code", S), ("procedure_name", S),
    ("procedure_date", TS), ("duration_minutes", I), ("cost", MONEY), ("performing_doctor_id", S), *STAGE_TAIL,
)

# Declared widths (characters) of the staged string columns; the warehouse
# rejects longer values on insert.
WIDTHS = {
    "patients_raw": {
        "patient_id": 20, "first_name": 100, "last_name": 100, "gender": 10, "phone": 20, "email": 100,
        "address_line1": 200, "city": 100, "state": 50, "zip_code": 10, "insurance_provider": 100,
        "emergency_contact_name": 100, "emergency_contact_phone": 20, "source_file": 100,
    },
    "doctors_raw": {
        "doctor_id": 20, "first_name": 100, "last_name": 100, "specialization": 100, "department": 100,
        "phone": 20, "email": 100, "license_number": 50, "source_file": 100,
    },
    "admissions_raw": {
        "admission_id": 20, "patient_id": 20, "doctor_id": 20, "room_number": 10, "admission_type": 50,
        "diagnosis_code": 20, "diagnosis_description": 500, "source_file": 100,
    },
    "procedures_raw": {
        "procedure_id": 20, "admission_id": 20, "procedure_code": 20, "procedure_name": 200,
        "performing_doctor_id": 20, "source_file": 100,
    },
}

FEEDS = {
    "patients": ("patients_raw", "patient_id", PATIENTS_RAW),
    "doctors": ("doctors_raw", "doctor_id", DOCTORS_RAW),
    "admissions": ("admissions_raw", "admission_id", ADMISSIONS_RAW),
    "procedures": ("procedures_raw", "procedure_id", PROCEDURES_RAW),
}

HISTORY = (
    ("effective_start_date", TS), ("effective_end_date", TS), ("is_current", B), ("created_date", TS), ("updated_date", TS),
)

DIM_PATIENT = _schema(("patient_key", L), *[(f.name, f.dataType) for f in PATIENTS_RAW.fields[:14]], *HISTORY)
DIM_DOCTOR = _schema(("doctor_key", L), *[(f.name, f.dataType) for f in DOCTORS_RAW.fields[:10]], *HISTORY)

FACT_ADMISSION = _schema(
    ("admission_key", L), ("admission_id", S), ("patient_key", L), ("doctor_key", L),
    ("admission_date_key", I), ("admission_time_key", I), ("discharge_date_key", I), ("discharge_time_key", I),
    ("room_number", S), ("admission_type", S), ("diagnosis_code", S), ("diagnosis_description", S),
    ("treatment_cost", MONEY), ("insurance_claim_amount", MONEY), ("length_of_stay_days", I),
    ("created_date", TS), ("updated_date", TS),
)
FACT_PROCEDURE = _schema(
    ("procedure_key", L), ("procedure_id", S), ("admission_key", L), ("procedure_date_key", I),
    ("procedure_time_key", I), ("performing_doctor_key", L), ("procedure_code", S), ("procedure_name", S),
    ("duration_minutes", I), ("cost", MONEY), ("created_date", TS),
)
ADMISSION_REJECTS = _schema(
    ("admission_id", S), ("patient_id", S), ("doctor_id", S), ("load_timestamp", TS), ("source_file", S),
    ("reason", S), ("run_at", TS), ("staged_values", S),
)
PROCEDURE_REJECTS = _schema(
    ("procedure_id", S), ("admission_id", S), ("performing_doctor_id", S), ("load_timestamp", TS),
    ("source_file", S), ("reason", S), ("run_at", TS), ("staged_values", S),
)
QUARANTINE = _schema(("table_name", S), ("business_key", S), ("load_timestamp", TS), ("source_file", S), ("reason", S), ("run_at", TS), ("staged_values", S))

LOAD_CONTROL = _schema(
    ("table_name", S), ("last_load_date", TS), ("last_successful_load", TS), ("load_status", S),
    ("records_loaded", L), ("created_date", TS), ("updated_date", TS), ("log_seq", L),
)
QUALITY_AUDIT = _schema(
    ("audit_id", L), ("table_name", S), ("check_name", S), ("check_result", S), ("record_count", L),
    ("error_details", S), ("check_date", TS),
)

COLUMN_RULES = _schema(("table_name", S), ("column_name", S), ("rule", S), ("width", I), ("violations", L), ("check_date", TS))

STREAM_BATCHES = _schema(("stream_name", S), ("query_id", S), ("batch_id", L), ("committed_at", TS))

MONEY_TOTAL = T.DecimalType(15, 2)
DAILY_METRICS = _schema(
    ("metric_date", D), ("total_admissions", L), ("total_discharges", L), ("current_occupancy", L),
    ("average_length_of_stay", MONEY_TOTAL), ("total_revenue", MONEY_TOTAL), ("total_procedures", L),
    ("emergency_admissions", L), ("elective_admissions", L), ("created_date", TS),
)
DEPARTMENT_PERFORMANCE = _schema(
    ("department", S), ("metric_month", D), ("total_admissions", L), ("average_length_of_stay", MONEY_TOTAL),
    ("total_revenue", MONEY_TOTAL), ("patient_satisfaction_score", T.DecimalType(3, 2)),
    ("readmission_rate", MONEY_TOTAL), ("created_date", TS),
)
for _name in ("patient_satisfaction_score", "readmission_rate"):
    DEPARTMENT_PERFORMANCE[_name].metadata = {"comment": "placeholder formula, not a measurement"}
DOCTOR_PRODUCTIVITY = _schema(
    ("doctor_key", L), ("metric_month", D), ("total_patients", L), ("total_procedures", L),
    ("total_revenue", MONEY_TOTAL), ("average_procedure_duration", T.DecimalType(10, 2)),
    ("patient_satisfaction_score", T.DecimalType(3, 2)), ("created_date", TS),
)

TABLES = {
    spec.name: spec
    for spec in [
        TableSpec("dim_patient", DIM_PATIENT, "snapshot", ("patient_key",), sort_by=("patient_id",)),
        TableSpec("dim_doctor", DIM_DOCTOR, "snapshot", ("doctor_key",), sort_by=("doctor_id",)),
        TableSpec("fact_admission", FACT_ADMISSION, "upsert", ("admission_id",), fixed=("admission_date_key",), sort_by=("admission_date_key",)),
        TableSpec("fact_procedure", FACT_PROCEDURE, "append", ("procedure_id",), sort_by=("procedure_date_key",)),
        TableSpec("admission_rejects", ADMISSION_REJECTS, "append"),
        TableSpec("procedure_rejects", PROCEDURE_REJECTS, "append"),
        TableSpec("quarantine", QUARANTINE, "append"),
        TableSpec("load_control", LOAD_CONTROL, "log"),
        TableSpec("data_quality_audit", QUALITY_AUDIT, "log"),
        TableSpec("column_rule_audit", COLUMN_RULES, "log"),
        TableSpec("stream_batches", STREAM_BATCHES, "append"),
        TableSpec("billed_stays", ADMISSIONS_RAW, "append"),
        TableSpec("billed_procedures", PROCEDURES_RAW, "append"),
        TableSpec("daily_hospital_metrics", DAILY_METRICS, "period", ("metric_date",), period_col="metric_date", sort_by=("metric_date",)),
        TableSpec("department_performance", DEPARTMENT_PERFORMANCE, "period", ("department", "metric_month"), period_col="metric_month", sort_by=("metric_month",)),
        TableSpec("doctor_productivity", DOCTOR_PRODUCTIVITY, "period", ("doctor_key", "metric_month"), period_col="metric_month", sort_by=("metric_month",)),
    ]
}
