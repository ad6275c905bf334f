from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import wardwise.operators.keys as keys
from wardwise.operators.compare import differing_rows, rows_beyond
from wardwise.operators.dedupe import latest_per_key
from wardwise.operators.quality import approx_group_quartiles, group_quartiles
from wardwise.operators.scd2 import HISTORY_COLUMNS, scd2_merge


def test_latest_row_breaks_ties_on_all_columns(spark):
    t = datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("a", t, None), ("a", t, "x"), ("a", t, "x"), ("b", t, None), (None, t, "z")],
        "k string, load_timestamp timestamp_ntz, v string",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, "k").collect())
    assert got == [("a", t, "x"), ("b", t, None)]


def test_latest_row_sorts_after_the_shuffle_only(spark, capsys):
    rows = spark.range(9).selectExpr("string(id) AS k", "timestamp_ntz '2024-01-01' AS load_timestamp", "string(id) AS v")
    latest_per_key(rows, "k").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_a_dimension_merge_sorts_only_business_keys(spark, monkeypatch):
    sorted_columns = []

    def assign(rows, *args):
        sorted_columns.append(rows.columns)
        return keys.assign_keys(rows, *args)

    monkeypatch.setattr("wardwise.operators.scd2.assign_keys", assign)
    dim = spark.createDataFrame(
        [(1, "b", "old", "x", datetime(2024, 1, 1), None, True, datetime(2024, 1, 1), datetime(2024, 1, 1))],
        "key long, id string, city string, note string, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, "
        "is_current boolean, created_date timestamp_ntz, updated_date timestamp_ntz",
    )
    staged = spark.createDataFrame([("c", "new", None), ("b", "new", "y"), ("a", None, "z")], "id string, city string, note string")
    merged = scd2_merge(dim, staged, "id", "key", ["city", "note"], ["city"], datetime(2024, 2, 1))
    assert sorted_columns == [["id"], ["id"]]
    assert (merged.inserted, merged.versioned) == (2, 1)
    assert merged.snapshot.columns == ["key", "id", "city", "note", *HISTORY_COLUMNS]
    got = sorted(tuple(r) for r in merged.snapshot.select("key", "id", "city", "note", "is_current").collect())
    assert got == [(1, "b", "old", "x", False), (2, "a", None, "z", True), (3, "c", "new", None, True), (4, "b", "new", "y", True)]


@pytest.mark.parametrize("coalesce", ["false", "true"])
def test_rank_rows_equals_a_global_row_number(spark, coalesce):
    """Over several ranges and over one."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        check_ranks(spark)
    finally:
        spark.conf.set(setting, before)


def check_ranks(spark):
    df = spark.range(0, 200).select(F.format_string("K%05d", (F.col("id") * 7919) % 200).alias("k"))
    ranked, n = keys.rank_rows(df, "k", "key", start=10)
    expected = df.select("k", (F.row_number().over(Window.orderBy("k")) + 10).alias("key"))
    assert n == 200
    assert sorted(ranked.collect()) == sorted(expected.collect())


def test_exact_quartiles_interpolate_like_numpy(spark):
    import numpy as np

    values = [1, 2, 3, 4, 10, 11, 50, 7, 7, 7]
    df = spark.createDataFrame([("g", v) for v in values] + [(None, 5), (None, 6)], "g string, v int")
    rows = {r["g"]: (r["q1"], r["q3"]) for r in group_quartiles(df, "g", "v").collect()}
    assert rows["g"] == pytest.approx((np.percentile(values, 25), np.percentile(values, 75)))
    assert rows[None] == pytest.approx((5.25, 5.75))


def test_approx_quartiles_are_group_values(spark):
    values = list(range(1000))
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    q1, q3 = approx_group_quartiles(df, "g", "v").select("q1", "q3").first()
    assert q1 in values and abs(q1 - 249.75) <= 10
    assert q3 in values and abs(q3 - 749.25) <= 10


def test_rows_beyond_an_earlier_state(spark):
    """Repeats count, and a value that moves to another column is a change."""
    schema = "k string, a int, b int"
    before = spark.createDataFrame([("same", 1, 2), ("moved", 5, None), ("twice", 1, 1), ("gone", 0, 0), (None, None, None)], schema)
    after = spark.createDataFrame([("same", 1, 2), ("moved", None, 5), ("twice", 1, 1), ("twice", 1, 1), (None, None, None)], schema)
    assert {tuple(r) for r in rows_beyond(before, after).collect()} == {("moved", None, 5), ("twice", 1, 1)}
    assert rows_beyond(before, after).count() == after.exceptAll(before).count() == 2


def test_equal_states_leave_no_rows_to_compare(spark):
    rows = spark.range(1000).selectExpr("id", "string(id) AS v")
    changed = rows.withColumn("v", F.when(F.col("id") == 7, "x").otherwise(F.col("v")))
    assert [part.count() for part in differing_rows(rows, rows.repartition(3))] == [0, 0]
    assert all(part.count() < 100 for part in differing_rows(rows, changed))
