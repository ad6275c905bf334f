import os
from decimal import Decimal
from pathlib import Path

import duckdb


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


def counting(df):
    """The same rows, and an accumulator that counts how many of them are read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema), read


def normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def rows_of(df):
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str, tables=("patients_raw", "doctors_raw", "admissions_raw", "procedures_raw", "load_control_log", "quality_audit_log")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    result = con.sql(sql).fetchall()
    return sorted((tuple(normal(v) for v in r) for r in result), key=repr)
