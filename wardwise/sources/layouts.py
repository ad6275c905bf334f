"""Delivered CSV files whose columns were added, dropped, renamed or reordered over the years."""

from __future__ import annotations

import csv
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwise.functions.dates import ts_lit
from wardwise.sources.staging import CSV_TIMESTAMP, UNQUOTED_EMPTY, append_to_feed, typed

CORRUPT = "_corrupt_record"


def file_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The first line of every file in a folder, and the paths of the files that begin with it.

    Rows of a file's first block are numbered in file order, so the smallest
    number is its header.  The result has an entry for each layout and a path
    for each file, as Spark's own file listing has.
    """
    lines = spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n"))
    first = lines.filter(F.col("start") == 0).groupBy("path").agg(F.min_by("value", "n").alias("header"))
    return {r.header: sorted(r.paths) for r in first.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()}


def declared_columns(header: str, schema: T.StructType, aliases: dict[str, str]) -> list[str | None]:
    """For each column of a header the declared column that it fills, whatever its case; None if there is none."""
    known, found = {f.name.lower(): f.name for f in schema.fields}, []
    for name in next(csv.reader([header.lstrip("\ufeff")]), []):
        name = name.strip().lower()
        column = known.get(aliases.get(name, name))
        found.append(None if column in found else column)
    return found


def ingest_layouts(
    spark: SparkSession, folder: str, schema: T.StructType, target: str, ingest_ts: datetime, aliases: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage all CSV files of a delivery folder by their own headers, with one declared schema.

    ``aliases`` maps former or foreign column names, in lower case, to declared
    ones.  Files with the same header are read together.  A declared column
    that a file lacks is NULL, and undeclared columns are left out.  Values are
    kept as they are; an empty unquoted field is NULL.  ``source_file`` is the
    file's name and ``load_timestamp`` the ingest time.

    Rows are appended to ``rows`` below ``target``, records that do not parse
    to ``quarantine`` with file name, text and what could be read, and each file's missing and
    undeclared columns to ``layouts``.  Returns these three tables.  A folder
    that is ingested twice is staged twice.
    """
    fields = [f for f in schema.fields if f.name not in ("load_timestamp", "source_file")]
    declared, stamped = T.StructType(fields), ts_lit(ingest_ts)
    rows, held, reports = [], [], []
    for header, paths in sorted(file_headers(spark, folder).items()):
        columns = declared_columns(header, declared, aliases or {})
        names = [name or f"__undeclared_{i}" for i, name in enumerate(columns)]
        layout = T.StructType([T.StructField(n, declared[n].dataType if c else T.StringType()) for n, c in zip(names, columns)])
        read = (
            spark.read.schema(layout.add(CORRUPT, T.StringType()))
            .option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("nullValue", UNQUOTED_EMPTY).option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", CSV_TIMESTAMP)
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("columnPruning", False)  # a parser that skips columns misses errors in them
            .csv(paths)
            .select("*", F.col("_metadata.file_name").alias("source_file"), stamped.alias("load_timestamp"))
        )
        rows.append(typed(read.filter(F.col(CORRUPT).isNull()), schema))
        held.append(read.filter(F.col(CORRUPT).isNotNull()).select(
            F.col("source_file").alias("file_name"), F.col(CORRUPT).alias("line"),
            F.to_json(F.struct(*names)).alias("parsed_values"), F.col("load_timestamp").alias("ingested_at")))
        given = [n.strip() for n in next(csv.reader([header]), [])]
        missing, undeclared = [f.name for f in fields if f.name not in columns], [n for n, c in zip(given, columns) if c is None]
        reports += [(path.rsplit("/", 1)[-1], missing, undeclared, ingest_ts) for path in paths]
    if not rows:
        raise FileNotFoundError(f"no files with a header in {folder}")
    report = spark.createDataFrame(reports, "file_name string, missing array<string>, undeclared array<string>, ingested_at timestamp_ntz")
    staged = []
    for name, part in (("rows", reduce(DataFrame.unionByName, rows)), ("quarantine", reduce(DataFrame.unionByName, held)), ("layouts", report)):
        path = f"{target.rstrip('/')}/{name}"
        append_to_feed(spark, path, part)
        staged.append(spark.read.schema(part.schema).parquet(path))
    return tuple(staged)
