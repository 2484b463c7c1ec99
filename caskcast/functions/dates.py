"""Date expressions and calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    """A typed DATE literal, so comparisons stay date comparisons and push down."""
    return F.lit(as_date(value))


def year_bounds(first_year: int, last_year: int) -> tuple[dt.date, dt.date]:
    """1 January of the first year and 31 December of the last year.

    Filtering on these bounds rather than on ``year(date)`` lets the Parquet
    reader skip row groups and partitions by their date statistics.
    """
    if first_year > last_year:
        raise ValueError(f"first year {first_year} is after last year {last_year}")
    return dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "week")


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def monday_of(value: DateLike) -> dt.date:
    d = as_date(value)
    return d - dt.timedelta(days=d.weekday())


def check_range(start: DateLike, end: DateLike) -> tuple[dt.date, dt.date]:
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"range start {s} is after its end {e}")
    return s, e


def date_spine(spark: SparkSession, start: DateLike, end: DateLike,
               step: str = "day", name: str = "date") -> DataFrame:
    """One row per day (or every seven days) from ``start`` to ``end`` inclusive.

    The spine is generated on an executor from one seed row; its size is
    fixed by the two bounds, not by the data.
    """
    s, e = check_range(start, end)
    interval = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS"}[step]
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr(interval))).alias(name)))


def spine_length(start: DateLike, end: DateLike, step: str = "day") -> int:
    s, e = check_range(start, end)
    days = (e - s).days
    return days + 1 if step == "day" else days // 7 + 1
