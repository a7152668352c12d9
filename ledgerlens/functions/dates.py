"""Calendar expressions over the integer ``date_key`` (``YYYYMMDD``)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReportingCalendar:
    """The span of sale dates the reports cover, both ends included."""

    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)

    @property
    def start_key(self) -> int:
        return int(self.start.strftime("%Y%m%d"))

    @property
    def end_key(self) -> int:
        return int(self.end.strftime("%Y%m%d"))


DEFAULT_CALENDAR = ReportingCalendar()


def _key_parts(key: Column) -> tuple[Column, Column, Column]:
    return ((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def valid_date_key(date_key: Column | str = "date_key") -> Column:
    """True when an eight-digit ``YYYYMMDD`` key names a real date; integer arithmetic only."""
    key = F.col(date_key) if isinstance(date_key, str) else date_key
    y, m, d = _key_parts(key)
    month_ok = (key >= 10000101) & (key <= 99991231) & m.between(1, 12)
    # make_date is only reached for a valid month, so it never fails.
    last = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, d.between(F.lit(1), last)).otherwise(F.lit(False))


def sale_date(date_key: Column | str = "date_key") -> Column:
    """The date a ``YYYYMMDD`` key names, or null when it is not a real date."""
    key = F.col(date_key) if isinstance(date_key, str) else date_key
    y, m, d = _key_parts(key)
    return F.when(valid_date_key(key), F.make_date(y, m, d))


def in_calendar(date_key: Column | str = "date_key",
                calendar: ReportingCalendar = DEFAULT_CALENDAR) -> Column:
    """True when the key is a real date inside the calendar span."""
    key = F.col(date_key) if isinstance(date_key, str) else date_key
    return key.between(calendar.start_key, calendar.end_key) & valid_date_key(key)


def year_month(year: Column | str, month: Column | str) -> Column:
    """``'YYYY-MM'`` from integer year and month."""
    return F.format_string("%04d-%02d", F.col(year) if isinstance(year, str) else year,
                           F.col(month) if isinstance(month, str) else month)


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def with_sale_calendar(lines, date_key: str = "date_key"):
    """Add ``sale_date``, ``year``, ``month`` and ``year_month`` to fact lines.

    Keys that are not real dates get nulls in all four columns. The parts are
    taken from the integer key, so no text is parsed or formatted per row.
    """
    key = F.col(date_key)
    y, m, _ = _key_parts(key)
    ok = valid_date_key(key)
    return (lines
            .withColumn("sale_date", sale_date(key))
            .withColumn("year", F.when(ok, y))
            .withColumn("month", F.when(ok, m))
            .withColumn("year_month", F.when(ok, F.concat(
                y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0")))))


# SQL text of the same checks, for DuckDB statements over the raw tables.

def sql_in_calendar(date_key: str = "date_key",
                    calendar: ReportingCalendar = DEFAULT_CALENDAR) -> str:
    return (f"({date_key} BETWEEN {calendar.start_key} AND {calendar.end_key} "
            f"AND try_strptime(CAST({date_key} AS VARCHAR), '%Y%m%d') IS NOT NULL)")


def sql_sale_date(date_key: str = "date_key") -> str:
    return (f"(CASE WHEN {date_key} BETWEEN 10000101 AND 99991231 "
            f"THEN CAST(try_strptime(CAST({date_key} AS VARCHAR), '%Y%m%d') AS DATE) END)")
