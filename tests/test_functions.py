from datetime import date, datetime

from pyspark.sql import functions as F

from wardwise.functions.dates import boundaries_crossed, completed_years, date_key, days_crossed, time_key, trailing_first_day
from wardwise.functions.numeric import exact_mean, truncated_mean


def test_keys_of_a_late_evening(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 8, 23, 50), datetime(2024, 3, 9, 0, 10))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(date_key("a"), time_key("a"), time_key("b"), days_crossed("a", "b")).first()
    assert tuple(r) == (20240308, 2345, 0, 1)


def test_boundaries_at_new_year(spark):
    df = spark.createDataFrame([(datetime(2023, 12, 31, 23, 59), datetime(2024, 1, 1, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    units = ["second", "minute", "hour", "day", "month", "year"]
    r = df.select(*[boundaries_crossed(u, "a", "b").alias(u) for u in units]).first()
    assert tuple(r) == (120, 2, 1, 1, 1, 1)


def test_boundaries_are_negative_backwards(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 1), datetime(2023, 12, 31, 23, 59))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(boundaries_crossed("hour", "a", "b")).first()[0] == -1


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (-9,)], "v int")
    # mean of 1, 2, 2 is 1.666..., of -9 alone is -9
    assert str(df.filter("v > 0").agg(exact_mean("v", 2, "decimal(15,2)")).first()[0]) == "1.67"
    neg = spark.createDataFrame([(-1,), (-2,)], "v int")
    assert str(neg.agg(exact_mean("v", 0, "decimal(15,0)")).first()[0]) == "-2"
    empty = df.filter("v > 100")
    assert empty.agg(exact_mean("v", 2, "decimal(15,2)")).first()[0] is None


def test_truncated_integer_mean(spark):
    df = spark.createDataFrame([(10,), (15,), (None,)], "v int")
    assert df.agg(truncated_mean("v")).first()[0] == 12


def test_completed_years_counts_a_birthday_on_the_day(spark):
    df = spark.createDataFrame([(date(2006, 12, 31),), (date(2007, 1, 1),), (date(2008, 2, 29),)], "d date")
    got = [r[0] for r in df.select(completed_years("d", date(2024, 12, 31))).collect()]
    assert got == [18, 17, 16]


def test_trailing_window_starts_after_a_midday_bound():
    assert trailing_first_day(datetime(2025, 1, 1, 12), 3, "month") == date(2024, 10, 2)
    assert trailing_first_day(datetime(2025, 1, 1, 12), 30, "day") == date(2024, 12, 3)
    assert trailing_first_day(datetime(2025, 1, 1, 0), 6, "month") == date(2024, 7, 1)
