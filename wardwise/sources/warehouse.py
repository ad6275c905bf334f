"""Append-only warehouse storage on Parquet.

Parquet files cannot be updated in place, and nothing here ever deletes a
file.  Every load writes its rows to a new ``run=<id>`` folder of the table
and then appends a commit record naming that folder.  Readers only see
committed folders, so a load that fails before its commit leaves the table
as it was.  How a table's committed folders combine depends on its mode:

``snapshot``  the latest committed folder is the whole table (dimensions)
``append``    all committed folders together (insert-only facts, logs)
``upsert``    all folders since the last snapshot; per key the row of the latest run wins
``period``    per period (a day or a month) the latest folder that replaced it
``log``       an append-only log written straight into the table folder

A log needs no commit record: each append is one Spark write, which only
becomes visible when the write job commits.  A log row that must appear together
with other tables is staged and committed like theirs instead.  A fork reads its
parent's log folders as well as its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_COL = "__run"

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("periods", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    mode: str  # snapshot | append | upsert | period
    key: tuple[str, ...] = ()
    #: Upsert tables: columns that never change after a key's first row.
    fixed: tuple[str, ...] = ()
    period_col: str | None = None
    sort_by: tuple[str, ...] = ()


@dataclass
class Commit:
    table_name: str
    run_id: int
    mode: str
    path: str
    periods: list[str] | None
    committed_at: datetime
    seq: int


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    specs: dict[str, TableSpec]
    commits: list[Commit] = field(default_factory=list)
    _next_run: int = 1
    log_roots: list[str] = field(default_factory=list)
    _written_logs: set = field(default_factory=set)

    # ------------------------------------------------------------------ open
    @classmethod
    def open(cls, spark: SparkSession, root: str, specs: dict[str, TableSpec]) -> "Warehouse":
        """Open (or start) a warehouse under ``root``, reading its commit log."""
        wh = cls(spark=spark, root=root.rstrip("/"), specs=specs)
        try:
            rows = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(wh._commit_log).collect()
        except AnalysisException:
            rows = []
        wh.commits = sorted((Commit(**r.asDict()) for r in rows), key=lambda c: c.seq)
        if wh.commits:
            wh._next_run = max(c.run_id for c in wh.commits) + 1
        wh.log_roots = [wh.root]
        for name, spec in specs.items():
            if spec.mode == "log":
                try:
                    spark.read.schema(spec.schema).option("recursiveFileLookup", "true").parquet(f"{wh.root}/{name}").limit(1).collect()
                    wh._written_logs.add((wh.root, name))
                except AnalysisException:
                    pass
        return wh

    @property
    def _commit_log(self) -> str:
        return f"{self.root}/_commits"

    def fork(self, root: str) -> "Warehouse":
        """A new warehouse that starts from this one's committed state.

        Only the commit records are copied; data folders are shared and never
        changed, so the fork's own loads leave this warehouse untouched.
        """
        other = Warehouse(spark=self.spark, root=root.rstrip("/"), specs=self.specs)
        other.commits = list(self.commits)
        other._next_run = self._next_run
        other.log_roots = [*self.log_roots, other.root]
        other._written_logs = set(self._written_logs)
        if other.commits:
            other._append_commit_rows(other.commits)
        return other

    # ----------------------------------------------------------------- write
    def new_run(self) -> int:
        run = self._next_run
        self._next_run += 1
        return run

    def stage(self, table: str, df: DataFrame, run_id: int) -> str:
        """Write a table's rows for a run into a new folder; nothing is visible yet."""
        spec = self.specs[table]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        if spec.mode == "upsert":
            out = out.withColumn(RUN_COL, F.lit(run_id).cast("long"))
        if spec.sort_by:
            out = out.sortWithinPartitions(*spec.sort_by)
        if spec.mode == "log":
            out = out.coalesce(1)
        # Outside a log's own folder, whose every file is visible.  A killed run
        # leaves its folders behind, so a later run of the same number needs new names.
        folder = f"_published/{table}" if spec.mode == "log" else table
        path = f"{self.root}/{folder}/run={run_id:08d}-{uuid.uuid4().hex[:8]}"
        out.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, run_id: int, staged: dict[str, str], at: datetime, periods: dict[str, list[str]] | None = None) -> None:
        """Publish staged folders of one run together, in one commit-log write."""
        periods = periods or {}
        seq = (self.commits[-1].seq if self.commits else 0) + 1
        new = []
        for i, (table, path) in enumerate(staged.items()):
            mode = self.specs[table].mode
            new.append(Commit(table, run_id, mode, path, periods.get(table), at, seq + i))
        self._append_commit_rows(new)
        self.commits.extend(new)

    def write(self, table: str, df: DataFrame, at: datetime, periods: list[str] | None = None) -> DataFrame:
        """Stage and commit one table in its own run; returns the committed rows."""
        run = self.new_run()
        path = self.stage(table, df, run)
        self.commit(run, {table: path}, at, {table: periods} if periods is not None else None)
        return self.read(table)

    def append_rows(self, table: str, rows: list[tuple], at: datetime) -> None:
        """Append literal rows (log records) to an append-mode or log table."""
        spec = self.specs[table]
        df = self.spark.createDataFrame(rows, spec.schema)
        if spec.mode == "log":
            self.append_log(table, df)
        else:
            self.write(table, df, at)

    def append_log(self, table: str, df: DataFrame) -> None:
        spec = self.specs[table]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        # Each append is a new folder: appending into one folder re-lists it every time.
        out.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{table}/{uuid.uuid4().hex}")
        self._written_logs.add((self.root, table))

    def _append_commit_rows(self, commits: list[Commit]) -> None:
        df = self.spark.createDataFrame([tuple(c.__dict__.values()) for c in commits], COMMIT_SCHEMA)
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self._commit_log}/{commits[-1].seq:010d}-{uuid.uuid4().hex[:8]}")

    # ------------------------------------------------------------------ read
    def _empty(self, spec: TableSpec) -> DataFrame:
        return self.spark.createDataFrame([], spec.schema)

    def _read_paths(self, spec: TableSpec, paths: list[str], with_run: bool = False) -> DataFrame:
        schema = spec.schema
        if with_run:
            schema = T.StructType(list(schema.fields) + [T.StructField(RUN_COL, T.LongType())])
        return self.spark.read.schema(schema).parquet(*paths)

    def table_commits(self, table: str) -> list[Commit]:
        return [c for c in self.commits if c.table_name == table]

    def read(self, table: str) -> DataFrame:
        """The table as committed."""
        spec = self.specs[table]
        if spec.mode == "log":
            paths = [f"{r}/{table}" for r in self.log_roots if (r, table) in self._written_logs]
            paths += [c.path for c in self.table_commits(table)]
            if not paths:
                return self._empty(spec)
            return self.spark.read.schema(spec.schema).option("recursiveFileLookup", "true").parquet(*paths)
        commits = self.table_commits(table)
        if not commits:
            return self._empty(spec)
        if spec.mode == "snapshot":
            return self._read_paths(spec, [commits[-1].path])
        if spec.mode == "append":
            return self._read_paths(spec, [c.path for c in commits])
        if spec.mode == "upsert":
            return self._read_upsert(spec, commits)
        if spec.mode == "period":
            return self._read_periods(spec, commits)
        raise ValueError(spec.mode)

    def read_columns(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Some columns of a table as committed.

        Where the rows of several runs are merged per key, only these columns
        and the key are shuffled; a plain selection after :meth:`read` would
        shuffle whole rows.
        """
        spec = self.specs[table]
        fields = [f for f in spec.schema.fields if f.name in (*spec.key, *columns)]
        narrow = replace(spec, schema=T.StructType(fields), fixed=tuple(c for c in spec.fixed if c in columns), sort_by=())
        return replace(self, specs={**self.specs, table: narrow}).read(table).select(*columns)

    def _read_upsert(self, spec: TableSpec, commits: list[Commit]) -> DataFrame:
        base = max((i for i, c in enumerate(commits) if c.mode == "snapshot"), default=0)
        live = commits[base:]
        rows = self._read_paths(spec, [c.path for c in live], with_run=True)
        if len(live) == 1:
            return rows.drop(RUN_COL)
        # Fixed columns are grouped by, so that filters on them reach the scan.
        names, grouped = [f.name for f in spec.schema.fields], (*spec.key, *spec.fixed)
        packed = F.struct(F.col(RUN_COL), *[F.col(n) for n in names if n not in grouped])
        latest = rows.groupBy(*grouped).agg(F.max(packed).alias("__row"))
        return latest.select(*[F.col(n if n in grouped else f"__row.{n}").alias(n) for n in names])

    def _read_periods(self, spec: TableSpec, commits: list[Commit]) -> DataFrame:
        winner: dict[str, Commit] = {}
        for c in commits:
            for p in c.periods or []:
                winner[p] = c
        by_path: dict[str, list[str]] = {}
        for p, c in winner.items():
            by_path.setdefault(c.path, []).append(p)
        if not by_path:
            return self._empty(spec)
        col = F.col(spec.period_col)
        frames = [
            self._read_paths(spec, [path]).filter(col.isin(*[date.fromisoformat(p) for p in ps]))
            for path, ps in sorted(by_path.items())
        ]
        return reduce(lambda a, b: a.unionByName(b), frames)

    def compact(self, table: str, at: datetime) -> None:
        """Write an upsert table's merged state as a new snapshot base."""
        spec = self.specs[table]
        if spec.mode != "upsert":
            raise ValueError("only upsert tables are compacted")
        merged = self.read(table)
        run = self.new_run()
        path = self.stage(table, merged, run)
        seq = (self.commits[-1].seq if self.commits else 0) + 1
        commit = Commit(table, run, "snapshot", path, None, at, seq)
        self._append_commit_rows([commit])
        self.commits.append(commit)

