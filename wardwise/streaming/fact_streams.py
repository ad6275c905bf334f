"""Continuous fact loads from staged feeds read as streams.

Each distinct ``load_timestamp`` is one delivery, processed at that time.  A
micro-batch may hold many deliveries; the sinks apply the per-delivery rules
to all of them at once with aggregations, so the result is the same however
the stream is cut into micro-batches.  Every micro-batch commits its fact
rows, its rejects and its batch id together; a replayed batch id is skipped,
and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwise.functions.dates import date_key, time_key
from wardwise.operators.calendar import Calendar
from wardwise.operators.dedupe import latest_per_key, null_key_rows
from wardwise.operators.keys import assign_keys, max_key
from wardwise.operators.scd2 import current_rows
from wardwise.plans.loads import _discharge_values, classify_admissions, classify_procedures, staged_values
from wardwise.plans.schemas import ADMISSIONS_RAW, PROCEDURES_RAW
from wardwise.sources.warehouse import Warehouse

UPDATABLE = ["discharge_date_key", "discharge_time_key", "length_of_stay_days", "treatment_cost", "insurance_claim_amount"]


class StreamSink:
    """Publishes each micro-batch of a stream once, together with its batch id."""

    stream_name = ""

    def __init__(self, wh: Warehouse, calendar: Calendar | None = None):
        self.wh = wh
        self.calendar = calendar
        self.checkpoint: str | None = None

    def query_id(self) -> str:
        """The identity that Spark keeps in a stream's checkpoint; another checkpoint counts its batches from 0 again."""
        if self.checkpoint is None:
            return ""
        return self.wh.spark.read.schema("id string").json(f"{self.checkpoint}/metadata").first().id

    def done(self, batch_id: int) -> bool:
        seen = self.wh.read("stream_batches").filter(
            (F.col("stream_name") == self.stream_name) & (F.col("query_id") == self.query_id()) & (F.col("batch_id") == batch_id)
        )
        return seen.limit(1).count() > 0

    def publish(self, batch_id: int, tables: dict[str, DataFrame], at: datetime) -> None:
        run = self.wh.new_run()
        marker = self.wh.spark.createDataFrame([(self.stream_name, self.query_id(), batch_id, at)], self.wh.specs["stream_batches"].schema)
        paths = {t: self.wh.stage(t, df, run) for t, df in tables.items()}
        paths["stream_batches"] = self.wh.stage("stream_batches", marker, run)
        self.wh.commit(run, paths, at)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        self.apply(batch, batch_id)


class AdmissionStreamSink(StreamSink):
    """Upserts the admission fact per delivery.

    A stay not yet loaded inserts at its first delivery that passes the load
    rules (created = updated = that delivery's time); from then on each
    delivery overwrites the discharge keys, stay length and amounts.  Earlier
    failing deliveries are rejected with their reason.
    """

    stream_name = "admissions"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        ts = F.col("load_timestamp")
        per_delivery = latest_per_key(batch, ["admission_id", "load_timestamp"])
        fact = wh.read("fact_admission")
        known = fact.select(F.col("admission_id").alias("__aid")).withColumn("__known", F.lit(True))
        classified = classify_admissions(per_delivery, wh.read("dim_patient"), wh.read("dim_doctor"), self.calendar)
        flagged = classified.join(known, classified["admission_id"] == known["__aid"], "left").drop("__aid")
        flagged = flagged.withColumn("__is_known", F.coalesce(F.col("__known"), F.lit(False))).drop("__known")
        passes = ~F.col("__is_known") & F.col("__reason").isNull()
        rows = flagged.withColumn("__t0", F.min(F.when(passes, ts)).over(Window.partitionBy("admission_id")))
        # Keys, facts and rejects all read the judged rows.
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.publish(batch_id, self.judged_tables(batch, rows, fact), datetime.now())
        finally:
            rows.unpersist()

    def judged_tables(self, batch: DataFrame, rows: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
        """The fact rows and rejects of a micro-batch whose deliveries were judged."""
        ts = F.col("load_timestamp")
        live = rows.filter(F.col("__is_known") | (F.col("__t0").isNotNull() & (ts >= F.col("__t0"))))
        upd_cols = ["load_timestamp", "admission_date", "discharge_date", "treatment_cost", "insurance_claim_amount"]
        last = live.groupBy(F.col("admission_id").alias("__lid")).agg(
            F.max(F.struct(*[F.col(c) for c in upd_cols])).alias("__last")
        ).select("__lid", *[F.col(f"__last.{c}").alias(c) for c in upd_cols])
        last_vals = last.select(
            "__lid", F.col("load_timestamp").alias("__updated"), *_discharge_values(last)
        )
        inserts = rows.filter(~F.col("__is_known") & (ts == F.col("__t0"))).drop(
            "patient_id", "doctor_id", "source_file", "__reason", "__is_known", "__t0", *UPDATABLE, "discharge_date")
        keyed, _ = assign_keys(inserts, "admission_id", "admission_key", max_key(fact, "admission_key"))
        base_cols = ["admission_key", "admission_id", "patient_key", "doctor_key", "room_number", "admission_type",
                     "diagnosis_code", "diagnosis_description"]
        new_base = keyed.select(
            *base_cols,
            date_key("admission_date").alias("admission_date_key"),
            time_key("admission_date").alias("admission_time_key"),
            F.col("load_timestamp").alias("created_date"),
        )
        old_base = fact.join(rows.filter(F.col("__is_known")).select("admission_id"), "admission_id", "left_semi").select(
            *base_cols, "admission_date_key", "admission_time_key", "created_date"
        )
        base = new_base.unionByName(old_base)
        delta = base.join(last_vals, base["admission_id"] == last_vals["__lid"]).select(
            *[F.col(c) for c in fact.columns if c not in UPDATABLE + ["updated_date"]],
            *[F.col(c) for c in UPDATABLE], F.col("__updated").alias("updated_date"),
        ).select(*fact.columns)
        rejected = rows.filter(~F.col("__is_known") & (F.col("__t0").isNull() | (ts < F.col("__t0"))))
        reject_cols = ["admission_id", "patient_id", "doctor_id", "load_timestamp", "source_file", staged_values(ADMISSIONS_RAW)]
        rejects = null_key_rows(batch, "admission_id").select(*reject_cols, F.lit("null_key").alias("reason")).unionByName(
            rejected.select(*reject_cols, F.col("__reason").alias("reason"))
        ).withColumn("run_at", F.col("load_timestamp"))
        return {"fact_admission": delta, "admission_rejects": rejects}


class ProcedureStreamSink(StreamSink):
    """Appends procedures per delivery against the admission fact as it then stood.

    A stay counts as loaded at a delivery when its created_date is at or
    before that delivery's time.  A procedure already loaded is skipped.
    """

    stream_name = "procedures"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        ts = F.col("load_timestamp")
        per_delivery = latest_per_key(batch, ["procedure_id", "load_timestamp"])
        fact = wh.read("fact_procedure")
        new = per_delivery.join(fact.select(F.col("procedure_id").alias("__id")), F.col("procedure_id") == F.col("__id"), "left_anti")
        stays = wh.read("fact_admission").select("admission_id", "admission_key", F.col("created_date").alias("__stay_at"))
        classified = classify_procedures(new, stays, wh.read("dim_doctor"), self.calendar, ("__stay_at",))
        # A stay loaded only after this delivery did not exist yet for it.
        not_yet = F.col("__stay_at").isNull() | (F.col("__stay_at") > ts)
        classified = classified.withColumn(
            "__reason",
            F.when(F.col("admission_key").isNull() | not_yet, "unknown_admission").otherwise(F.col("__reason")),
        ).drop("__stay_at")
        first = F.min(F.when(F.col("__reason").isNull(), ts)).over(Window.partitionBy("procedure_id"))
        # Keys, facts and rejects all read the judged rows.
        rows = classified.withColumn("__t0", first).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.publish(batch_id, self.judged_tables(batch, rows, fact), datetime.now())
        finally:
            rows.unpersist()

    def judged_tables(self, batch: DataFrame, rows: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
        """The fact rows and rejects of a micro-batch whose deliveries were judged."""
        ts = F.col("load_timestamp")
        inserts = rows.filter(ts == F.col("__t0")).drop("admission_id", "performing_doctor_id", "source_file", "__reason", "__t0")
        keyed, _ = assign_keys(inserts, "procedure_id", "procedure_key", max_key(fact, "procedure_key"))
        facts = keyed.select(
            "procedure_key", "procedure_id", "admission_key",
            date_key("procedure_date").alias("procedure_date_key"), time_key("procedure_date").alias("procedure_time_key"),
            "performing_doctor_key", "procedure_code", "procedure_name", "duration_minutes", "cost",
            F.col("load_timestamp").alias("created_date"),
        )
        reject_cols = ["procedure_id", "admission_id", "performing_doctor_id", "load_timestamp", "source_file", staged_values(PROCEDURES_RAW)]
        rejected = rows.filter(F.col("__t0").isNull() | (ts < F.col("__t0")))
        rejects = null_key_rows(batch, "procedure_id").select(*reject_cols, F.lit("null_key").alias("reason")).unionByName(
            rejected.select(*reject_cols, F.col("__reason").alias("reason"))
        ).withColumn("run_at", F.col("load_timestamp"))
        return {"fact_procedure": facts, "procedure_rejects": rejects}


def run_stream(spark: SparkSession, source: str, schema, sink: StreamSink, checkpoint: str, max_files: int | None = None) -> None:
    """Process everything available in ``source`` through ``sink``, then stop.

    Progress lives in ``checkpoint``; starting again with the same checkpoint
    resumes after the last completed micro-batch.
    """
    sink.checkpoint = checkpoint
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
