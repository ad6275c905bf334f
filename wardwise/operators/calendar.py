"""Generated calendar dimensions: one row per day, and the 96 quarter-hours."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwise.functions.dates import date_key, key_of

# Largest calendar (in days) that joins may broadcast: about 270 years.
BROADCAST_DAYS = 100_000


@dataclass(frozen=True)
class Calendar:
    """A contiguous span of days, inclusive at both ends."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def start_key(self) -> int:
        return key_of(self.start)

    @property
    def end_key(self) -> int:
        return key_of(self.end)

    def contains(self, key: Column) -> Column:
        """True when a yyyyMMdd key is a day of the calendar.

        The span is contiguous, so membership is a range test on the key: no
        join, and the bounds reach the Parquet scan as pushed filters.
        """
        return key.isNotNull() & key.between(self.start_key, self.end_key)

    def dim_date(self, spark: SparkSession) -> DataFrame:
        return dim_date(spark, self.start, self.end)


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from start to end.

    Sunday is day 1 and Saturday day 7; weeks are ISO weeks; Saturday and
    Sunday make the weekend.  Names are English.
    """
    n = (end - start).days + 1
    if n <= 0:
        raise ValueError("calendar end precedes its start")
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month_of_year"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """The 96 quarter-hour slots that time keys take.

    hour_description: Night 0-5, Morning 6-11, Afternoon 12-17, Evening 18-23.
    shift: Day for hours 7-14, Evening 15-22, Night otherwise.
    """
    slots = spark.range(96).select((F.col("id") / 4).cast("int").alias("hour"), ((F.col("id") % 4) * 15).cast("int").alias("minute"))
    h = F.col("hour")
    return slots.select(
        (h * 100 + F.col("minute")).cast("int").alias("time_key"),
        F.format_string("%02d:%02d:00", h, F.col("minute")).alias("full_time"),
        h,
        F.col("minute"),
        F.when(h < 6, "Night").when(h < 12, "Morning").when(h < 18, "Afternoon").otherwise("Evening").alias("hour_description"),
        F.when(h.between(7, 14), "Day").when(h.between(15, 22), "Evening").otherwise("Night").alias("shift"),
    )


def calendar_lookup(calendar: Calendar, spark: SparkSession) -> DataFrame:
    """The calendar for a join; broadcast, since its size is the number of days."""
    frame = calendar.dim_date(spark)
    return F.broadcast(frame) if calendar.days <= BROADCAST_DAYS else frame
