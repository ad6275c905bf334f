"""Staged feeds: reading them, appending delivered batches, ingesting delivered files."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwise.functions.dates import ts_lit
from wardwise.plans.schemas import ADMISSIONS_RAW, DOCTORS_RAW, PATIENTS_RAW, PROCEDURES_RAW

FEED_SCHEMAS = {
    "patients_raw": PATIENTS_RAW,
    "doctors_raw": DOCTORS_RAW,
    "admissions_raw": ADMISSIONS_RAW,
    "procedures_raw": PROCEDURES_RAW,
}


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in declared order and types; missing columns become NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


@dataclass
class Staging:
    """The staged feeds as DataFrames, each read with its declared schema."""

    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Staging":
        """Feeds stored as ``<folder>/<feed>.parquet``."""
        folder = folder.rstrip("/")
        return cls({name: spark.read.schema(schema).parquet(f"{folder}/{name}.parquet") for name, schema in FEED_SCHEMAS.items()})

    def frame(self, name: str) -> DataFrame:
        return self.frames[name]

    def with_frame(self, name: str, df: DataFrame) -> "Staging":
        return Staging({**self.frames, name: typed(df, FEED_SCHEMAS[name])})


def stage_ingest(batch: DataFrame, schema: T.StructType, load_ts: datetime, source: str | None = None) -> DataFrame:
    """Type a delivered batch to the feed's schema and stamp load time and source.

    Values are not trimmed, deduplicated or checked; that is the loads' job.
    A batch that brings its own ``load_timestamp`` keeps it only where set.
    """
    stamped = batch
    if "load_timestamp" in batch.columns:
        stamped = stamped.withColumn("load_timestamp", F.coalesce(F.col("load_timestamp").cast("timestamp_ntz"), ts_lit(load_ts)))
    else:
        stamped = stamped.withColumn("load_timestamp", ts_lit(load_ts))
    if source is not None:
        stamped = stamped.withColumn("source_file", F.lit(source))
    return typed(stamped, schema)


def append_to_feed(spark: SparkSession, feed_path: str, batch: DataFrame) -> None:
    """Append a typed batch to a feed folder; existing files are never rewritten.

    The feed has no commit records, so files only move into place when all
    tasks are done, and a failed append leaves none of the batch behind.
    """
    batch.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "1").parquet(feed_path)


CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# The CSV parser reports an unquoted empty field as the null value and a quoted
# one ("") as the empty value.  A control character that no delivery contains
# stands for NULL, so the two stay apart: empty unquoted is NULL, "" is ''.
UNQUOTED_EMPTY = "\u0000"


def file_ingest(spark: SparkSession, folder: str, schema: T.StructType, target: str, ingest_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Stage every CSV file delivered to ``folder`` once, with a declared schema and no inference.

    Rows are appended below ``target`` and records that do not parse go to a
    quarantine there, with their file's name and text.  Both keep their
    progress, so another start takes only files that came since, and one that
    was interrupted goes on where it stopped.  Each row's ``source_file`` is the
    name of its file and ``load_timestamp`` the ingest time.  Empty unquoted
    fields are NULL; a quoted empty field stays an empty string.

    Returns all staged rows and the whole quarantine.
    """
    data_fields = [f for f in schema.fields if f.name not in ("load_timestamp", "source_file")]
    lines = (
        spark.readStream.schema(T.StructType([*data_fields, T.StructField("_corrupt_record", T.StringType())]))
        .option("header", True)
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("enforceSchema", False)
        .csv(folder)
        .select("*", F.col("_metadata.file_name").alias("source_file"), ts_lit(ingest_ts).alias("load_timestamp"))
    )
    # Both parts name all columns: a parser that may skip some misses errors in them.
    parsed = F.to_json(F.struct(*[f.name for f in data_fields])).alias("parsed_values")
    parts = {
        "rows": typed(lines.filter(F.col("_corrupt_record").isNull()), schema),
        "quarantine": lines.filter(F.col("_corrupt_record").isNotNull()).select(
            F.col("source_file").alias("file_name"), F.col("_corrupt_record").alias("line"), parsed, F.col("load_timestamp").alias("ingested_at")),
    }
    target = target.rstrip("/")
    for name, part in parts.items():
        writer = part.writeStream.format("parquet").option("checkpointLocation", f"{target}/progress/{name}")
        writer.trigger(availableNow=True).start(f"{target}/{name}").awaitTermination()
    staged, quarantine = (spark.read.schema(part.schema).parquet(f"{target}/{name}") for name, part in parts.items())
    return staged, quarantine
