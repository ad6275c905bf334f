"""A running bill per stay from stays and procedures that arrive as two streams, in any order.

Each stream keeps the latest row of every id that a micro-batch brought.  Which
row is the latest does not depend on the order of arrival, and neither does the
bill; a procedure waits in its table until its stay arrives, however long.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwise.operators.dedupe import latest_per_key
from wardwise.sources.warehouse import Warehouse
from wardwise.streaming.fact_streams import StreamSink


class LatestRowSink(StreamSink):
    """Keeps the latest row per key of each micro-batch in a table; rows without a key are left out."""

    def __init__(self, wh: Warehouse, table: str, key: str):
        super().__init__(wh)
        self.stream_name, self.table, self.key = table, table, key

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.publish(batch_id, {self.table: latest_per_key(batch, self.key)}, datetime.now())


def stay_sink(wh: Warehouse) -> LatestRowSink:
    return LatestRowSink(wh, "billed_stays", "admission_id")


def procedure_sink(wh: Warehouse) -> LatestRowSink:
    return LatestRowSink(wh, "billed_procedures", "procedure_id")


def stay_bills(wh: Warehouse) -> DataFrame:
    """Every stay with its own cost and that of the procedures that name it by now."""
    stays = latest_per_key(wh.read("billed_stays"), "admission_id")
    procedures = latest_per_key(wh.read("billed_procedures"), "procedure_id")
    costs = procedures.groupBy("admission_id").agg(F.count("*").alias("n"), F.sum("cost").alias("sum"))
    cost = F.coalesce("sum", F.lit(0)).cast("decimal(20,2)")
    return stays.join(costs, "admission_id", "left").select(
        "admission_id", "patient_id", "treatment_cost", F.col("discharge_date").isNotNull().alias("discharged"),
        F.coalesce("n", F.lit(0)).cast("long").alias("procedure_count"), cost.alias("procedure_cost"),
        (F.coalesce("treatment_cost", F.lit(0)) + cost).cast("decimal(20,2)").alias("bill"),
    )


def waiting_procedures(wh: Warehouse) -> DataFrame:
    """Procedures whose stay has not arrived."""
    return latest_per_key(wh.read("billed_procedures"), "procedure_id").join(wh.read("billed_stays").select("admission_id"), "admission_id", "left_anti")
