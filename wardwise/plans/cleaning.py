"""Cleaning the staged feeds before they are loaded."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardwise.functions.dates import ts_lit
from wardwise.functions.text import clean_text, title_case
from wardwise.operators.dedupe import latest_per_key
from wardwise.plans.schemas import FEEDS
from wardwise.sources.staging import Staging

log = logging.getLogger(__name__)

CASES = {
    F.upper: ("patient_id", "doctor_id", "admission_id", "procedure_id", "performing_doctor_id", "state", "diagnosis_code", "procedure_code"),
    F.lower: ("email",),
    title_case: ("admission_type", "department"),
}
CASE_OF = {column: case for case, columns in CASES.items() for column in columns}


def clean_strings(rows: DataFrame) -> DataFrame:
    """Every string NFC-normalized, trimmed of Unicode white space, blank to NULL;
    ids, states and codes upper-cased, emails lower-cased, types and departments
    in title case.  Cleaning is idempotent.
    """
    exprs = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = CASE_OF.get(f.name, lambda v: v)(clean_text(c))
        exprs.append(c.alias(f.name))
    return rows.select(*exprs)


def clean_patients(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The patient feed cleaned, one latest row per patient, and the dropped rows with no id."""
    cleaned = clean_strings(patients)
    return latest_per_key(cleaned, "patient_id"), cleaned.filter(F.col("patient_id").isNull())


def write_clean_zone(staging: Staging, target: str, upto: datetime) -> tuple[Staging, dict[str, int]]:
    """Write all four feeds cleaned below ``target``, from rows staged up to a time, one latest row per id.

    The folder opens as a staging area of its own, so every load can read it
    in place of the raw feeds.  Returns it, and how many rows of each feed
    were dropped for having no id.
    """
    dropped = {}
    for table, key, _ in FEEDS.values():
        seen = Observation()
        cleaned = clean_strings(staging.frame(table).filter(F.col("load_timestamp") <= ts_lit(upto)))
        counted = cleaned.observe(seen, F.count_if(F.col(key).isNull()).alias("dropped"))
        latest_per_key(counted, key).write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{table}.parquet")
        dropped[table] = seen.get["dropped"]
    log.info("clean zone %s: rows without an id dropped: %s", target, dropped)
    return Staging.from_folder(staging.frame("patients_raw").sparkSession, target), dropped
