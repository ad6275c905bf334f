"""The per-feed load control log: state changes appended, the latest row is the state.

Each feed's watermark is the ``last_successful_load`` of its latest row.  Only a
SUCCESS row moves either load date, so a failed load never moves the watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwise.sources.warehouse import Warehouse

FEED_NAMES = ["patients", "doctors", "admissions", "procedures"]
SEED_DATE = datetime(1900, 1, 1)


def latest_state(log: DataFrame, order: tuple[str, ...] = ("updated_date", "log_seq")) -> DataFrame:
    """Per table_name the row with the greatest ``order`` values."""
    cols = log.columns
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    return log.groupBy("table_name").agg(F.max(packed).alias("__r")).select(*[F.col(f"__r.{c}").alias(c) for c in cols])


class LoadControl:
    """Load control of one warehouse; keeps a copy of the latest state per feed."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        rows = latest_state(wh.read("load_control")).collect()
        self.state = {r["table_name"]: r.asDict() for r in rows}
        self.seq = max((r["log_seq"] for r in rows), default=0)

    def seed(self, at: datetime) -> None:
        """READY at 1900-01-01 for every feed not yet known."""
        missing = [f for f in FEED_NAMES if f not in self.state]
        if missing:
            self._append([(f, SEED_DATE, SEED_DATE, "READY", None, at, at) for f in missing], at)

    def watermark(self, feed: str) -> datetime:
        row = self.state.get(feed)
        mark = row["last_successful_load"] if row else None
        return mark or SEED_DATE

    def mark(self, feed: str, status: str, at: datetime, records: int | None = None) -> None:
        self._append([self._change(feed, status, at, records)], at)

    def publish(self, run: int, staged: dict[str, str], feed: str, at: datetime, records: int) -> None:
        """Commit a load's folders and its SUCCESS row, so its watermark, in one step."""
        rows = self._numbered([self._change(feed, "SUCCESS", at, records)])
        frame = self.wh.spark.createDataFrame(rows, self.wh.specs["load_control"].schema)
        self.wh.commit(run, {**staged, "load_control": self.wh.stage("load_control", frame, run)}, at)
        self._remember(rows)

    def publish_runs(self, run: int, staged: dict[str, str], feed: str, runs: list[tuple[datetime, int]]) -> None:
        """Commit the result of several runs together with their RUNNING and SUCCESS rows, in order."""
        rows = []
        for at, records in runs:
            for status, n in (("RUNNING", None), ("SUCCESS", records)):
                rows += self._numbered([self._change(feed, status, at, n)])
                self._remember(rows[-1:])
        frame = self.wh.spark.createDataFrame(rows, self.wh.specs["load_control"].schema)
        self.wh.commit(run, {**staged, "load_control": self.wh.stage("load_control", frame, run)}, runs[-1][0])

    def _change(self, feed: str, status: str, at: datetime, records: int | None) -> tuple:
        prev = self.state.get(feed) or {"last_load_date": SEED_DATE, "last_successful_load": SEED_DATE, "created_date": at}
        if status == "SUCCESS":
            last_load, last_success = at, at
        else:
            last_load, last_success = prev["last_load_date"], prev["last_successful_load"]
        return (feed, last_load, last_success, status, records, prev["created_date"], at)

    def _append(self, rows: list[tuple], at: datetime) -> None:
        full = self._numbered(rows)
        self.wh.append_rows("load_control", full, at)
        self._remember(full)

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        full = []
        for r in rows:
            self.seq += 1
            full.append((*r, self.seq))
        return full

    def _remember(self, full: list[tuple]) -> None:
        names = [f.name for f in self.wh.specs["load_control"].schema.fields]
        for r in full:
            self.state[r[0]] = dict(zip(names, r))
