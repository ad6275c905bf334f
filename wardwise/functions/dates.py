"""Calendar keys and boundary-counting date differences as Spark expressions.

All functions work on zoneless timestamps and dates without reading the
session time zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

import calendar as _calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime) -> Column:
    """A zoneless timestamp literal (never shifted by a time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_key(ts: Column | str) -> Column:
    """yyyyMMdd of a date or timestamp as an integer; NULL stays NULL."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def time_key(ts: Column | str) -> Column:
    """hour*100 plus the minute rounded down to a quarter hour: 23:50 gives 2345."""
    t = _col(ts)
    minute = F.minute(t)
    return (F.hour(t) * 100 + minute - minute % 15).cast("int")


def key_to_date(key: Column | str) -> Column:
    """The calendar date of a yyyyMMdd key."""
    k = _col(key)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def days_crossed(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from start to end, negative when end precedes start."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def boundaries_crossed(unit: str, start: Column | str, end: Column | str) -> Column:
    """Unit boundaries crossed from start to end (a DATEDIFF that counts boundaries).

    The difference of both times truncated to the unit: from 23:59 on 31 December
    to 00:01 the next day that is 120 seconds, 2 minutes and 1 hour, day, month and year.
    """
    a, b = _col(start), _col(end)
    unit = unit.lower()
    days = days_crossed(a, b).cast("long")
    if unit == "day":
        return days
    if unit == "hour":
        return days * 24 + (F.hour(b) - F.hour(a))
    if unit == "minute":
        return days * 1440 + (F.hour(b) * 60 + F.minute(b)) - (F.hour(a) * 60 + F.minute(a))
    if unit == "second":
        sec_b = F.hour(b) * 3600 + F.minute(b) * 60 + F.second(b)
        sec_a = F.hour(a) * 3600 + F.minute(a) * 60 + F.second(a)
        return days * 86400 + (sec_b - sec_a)
    if unit == "month":
        return ((F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))).cast("long")
    if unit == "year":
        return (F.year(b) - F.year(a)).cast("long")
    raise ValueError(f"unknown unit {unit!r}")


def completed_years(birth: Column | str, on: date) -> Column:
    """Age in completed years on a date; a birthday on that date counts."""
    d = _col(birth)
    before_birthday = (F.month(d) > on.month) | ((F.month(d) == on.month) & (F.dayofmonth(d) > on.day))
    return F.lit(on.year) - F.year(d) - F.when(before_birthday, 1).otherwise(0)


def add_months(value: datetime, months: int) -> datetime:
    """Calendar month arithmetic that clamps to the month's last day."""
    total = value.year * 12 + (value.month - 1) + months
    year, month = divmod(total, 12)
    day = min(value.day, _calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


def shift(value: datetime, n: int, unit: str) -> datetime:
    """value plus n seconds, minutes, hours, days or months."""
    unit = unit.lower()
    if unit == "month":
        return add_months(value, n)
    if unit in ("second", "minute", "hour", "day"):
        return value + timedelta(**{unit + "s": n})
    raise ValueError(f"unknown unit {unit!r}")


def first_day_at_or_after(bound: datetime) -> date:
    """The first calendar day whose midnight is at or after a bound."""
    day = bound.date()
    return day if bound == datetime(day.year, day.month, day.day) else day + timedelta(days=1)


def trailing_first_day(as_of: datetime, n: int, unit: str) -> date:
    """First day of a trailing window: days whose midnight is at or after as_of - n units."""
    return first_day_at_or_after(shift(as_of, -n, unit))


def key_of(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def month_start(day: date) -> date:
    return date(day.year, day.month, 1)


def next_month(day: date) -> date:
    return date(day.year + (day.month == 12), day.month % 12 + 1, 1)
