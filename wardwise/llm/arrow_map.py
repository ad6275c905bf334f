"""Row-wise Python work on Arrow batches, and the saved tables between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from wardwise.session import checkpoint_root, scratch_path

BROADCAST_ROWS = 1_000_000
#: Rows of an Arrow batch that are Python objects at a time.
SLICE = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches; memory that is free by then goes back to the system."""
    for batch in batches:
        for k in range(0, batch.num_rows, SLICE):
            yield batch.slice(k, SLICE)
        del batch
        pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``func`` with the values of each row; every tuple that it yields is a row of the result.

    Results are sent on after every few rows, so a task holds one batch of
    input at a time.
    """
    fields = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [row for values in zip(*(c.to_pylist() for c in batch.columns), strict=True) for row in func(*values)]
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)], schema=fields
            )

    return df.mapInArrow(run, schema)


def groups_in_order(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows that are equal in their first ``n_keys`` columns, across batch borders."""
    key: tuple | None = None
    rows: list[tuple] = []
    for batch in slices(batches):
        for values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if values[:n_keys] != key:
                if key is not None:
                    yield key, rows
                key, rows = values[:n_keys], []
            rows.append(values[n_keys:])
    if key is not None:
        yield key, rows


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to the shared scratch folder and read them back, so that a lost executor repeats no earlier step."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate table in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def to_texts(ids: DataFrame) -> DataFrame:
    """A saved table of ids, to be joined with texts: up to BROADCAST_ROWS rows travel to the texts, beyond that both sides are shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def without_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is not in the saved table ``ids``.  Rows without an id stay."""
    return df.join(to_texts(ids), id_col, "left_anti")
